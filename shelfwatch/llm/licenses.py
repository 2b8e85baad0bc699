"""License notice detection using dictionary compression, verified by word-level alignment.

The words around each keyword, such as "license", form a candidate block. The block is compressed
with each template as a raw zstandard dictionary: the greater the overlap, the smaller the output.
The templates with the largest size reductions are aligned with the block, and the word-level diff
determines whether they match. Texts without a keyword never leave the JVM.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from heapq import nlargest
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.llm.columns import pack_row, unpack_row
from shelfwatch.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    NEGATIONS,
    TEMPLATES,
)
from shelfwatch.operators.skew import spread

NOTICES_SCHEMA = """array<struct<license string, start int, end int, reduction double, similarity double,
    differences array<string>>>"""

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Negative levels skip entropy coding, whose noise would mask the savings from a short notice.
_COMPRESSION_LEVEL = -1
# Makes every block compressible. Otherwise, blocks with small savings would be stored uncompressed.
_PADDING = bytes(32)
# Minimum number of words a block extends beyond a template that contains its keyword.
_SLACK_WORDS = 4
# A notice is discarded if a negation precedes it within this many words in the same sentence.
_NEGATION_WINDOW = 2


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. Each (license, text) template must contain a word with a prefix in `cues`.

    For each block, the top `winners` templates by size reduction are aligned if they reach
    `least_reduction`, where 1 is the saving from compressing the template against itself. A match
    must reach `least_similarity`, the fraction of words shared by the notice and the template.
    """

    templates: tuple[tuple[str, str], ...] = TEMPLATES
    cues: tuple[str, ...] = LICENSE_KEYWORDS
    winners: int = 8
    least_reduction: float = 0.4
    least_similarity: float = 0.85

    def __post_init__(self):
        for license_id, text in self.templates:
            if not any(
                word.startswith(self.cues)
                for word in _WORD_PATTERN.findall(text.lower())
            ):
                raise ValueError(f"a template of {license_id} holds none of the cues")


def scan_licenses(
    docs: DataFrame, scan: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Scan each row's full `text` and add its `notices` (`NOTICES_SCHEMA`), ordered by position.

    `start` and `end` are code point offsets, and `differences` lists the words that are missing
    (`-word`) or added (`+word`). Case, punctuation and line breaks are ignored. A match is rejected
    if a version number or distinguishing word differs. When matches overlap, the one with the most
    words in common is kept, and ties go to the earlier template.

    Null and empty texts have no notices. Duplicate rows get identical results, empty input gives
    empty output, and an existing `notices` column is overwritten.
    """
    spark_type = DataType.fromDDL(NOTICES_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(scan)
        for texts in batches:
            yield pa.array(
                [scanner.notices(text.as_py()) for text in texts], arrow_type
            )

    text = F.make_valid_utf8("row.text")
    has_keyword = text.rlike(
        f"(?iu)(?<![a-z])(?:{'|'.join(map(re.escape, scan.cues))})"
    )
    notices = F.arrow_udf(find_notices, spark_type)(
        F.when(has_keyword, text).otherwise("")
    )
    return unpack_row(spread(pack_row(docs)).withColumn("notices", notices), "notices")


class _Template:
    """A license template and a compressor that uses its text as the dictionary."""

    def __init__(
        self, license_id: str, text: str, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license_id = license_id
        self.words = _WORD_PATTERN.findall(text.lower())
        data = _as_bytes(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            data.removesuffix(_PADDING), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self.compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=dictionary
        )
        self.own_saving = max(
            len(baseline_compressor.compress(data))
            - len(self.compressor.compress(data)),
            1,
        )
        # Round the block radius up to a power of two so templates of similar length share blocks.
        self.reach = 1 << (len(self.words) + _SLACK_WORDS - 1).bit_length()


class _Match(NamedTuple):
    """A verified template match over a range of word indices."""

    words: range
    common: int
    template: int
    reduction: float
    similarity: float
    differences: list[str]


class _Scanner:
    """A license scanner that holds the compressors for one Spark task."""

    def __init__(self, scan: LicenseScanConfig):
        self.scan = scan
        self.plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self.templates = [
            _Template(*template, self.plain) for template in scan.templates
        ]

    def notices(self, text: str) -> list[tuple]:
        """Return the notices in a text as tuples matching `NOTICES_SCHEMA`."""
        spans = list(_WORD_PATTERN.finditer(text))
        words = [span[0].lower() for span in spans]
        keyword_indices = (
            i for i, word in enumerate(words) if word.startswith(self.scan.cues)
        )
        matches = [
            match
            for keyword_idx in keyword_indices
            for match in self._matches(words, keyword_idx)
        ]
        notices, covered_indices = [], set()
        for match in sorted(
            matches, key=lambda m: (-m.common, len(m.differences), m.template)
        ):
            if covered_indices.isdisjoint(match.words):
                covered_indices.update(match.words)
                start = spans[match.words[0]].start()
                end = spans[match.words[-1]].end()
                preceding_text = text[
                    spans[max(match.words[0] - _NEGATION_WINDOW, 0)].start() : start
                ]
                if NEGATIONS.isdisjoint(
                    re.split(r"[.!?\n]", preceding_text.lower())[-1].split()
                ):
                    license_id = self.templates[match.template].license_id
                    match_details = match.reduction, match.similarity, match.differences
                    notices.append((license_id, start, end, *match_details))
        return sorted(notices, key=lambda notice: notice[1])

    def _matches(self, words: list[str], keyword_idx: int) -> Iterator[_Match]:
        blocks = {
            radius: range(
                max(keyword_idx - radius, 0), min(keyword_idx + radius, len(words))
            )
            for radius in {template.reach for template in self.templates}
        }
        block_bytes = {
            radius: _as_bytes(words[span.start : span.stop])
            for radius, span in blocks.items()
        }
        baseline_sizes = {
            radius: len(self.plain.compress(block))
            for radius, block in block_bytes.items()
        }
        reductions = [
            (baseline_sizes[t.reach] - len(t.compressor.compress(block_bytes[t.reach])))
            / t.own_saving
            for t in self.templates
        ]
        for template_idx in nlargest(
            self.scan.winners, range(len(reductions)), reductions.__getitem__
        ):
            reduction = reductions[template_idx]
            if reduction < self.scan.least_reduction:
                return
            template_words, block = (
                self.templates[template_idx].words,
                blocks[self.templates[template_idx].reach],
            )
            match_slice, missing, added = _align(
                template_words, words[block.start : block.stop]
            )
            num_common = len(template_words) - len(missing)
            similarity = (
                2 * num_common / (len(template_words) + num_common + len(added))
            )
            if similarity >= self.scan.least_similarity and not _contradicts_template(
                missing, added
            ):
                differences = [f"-{word}" for word in missing] + [
                    f"+{word}" for word in added
                ]
                yield _Match(
                    block[match_slice],
                    num_common,
                    template_idx,
                    reduction,
                    similarity,
                    differences,
                )


def _as_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _align(
    template_words: list[str], block: list[str]
) -> tuple[slice, list[str], list[str]]:
    """Align a template with a block and return the matched slice, missing words and added words."""
    runs = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()[:-1]
    # Trim isolated matches at either end, which would pull unrelated words into the alignment.
    while len(runs) > 1 and runs[1].b - runs[0].b > 2 * runs[0].size + _SLACK_WORDS:
        del runs[0]
    while (
        len(runs) > 1
        and runs[-1].b - runs[-2].b - runs[-2].size > runs[-1].size + _SLACK_WORDS
    ):
        del runs[-1]
    if not runs:
        return slice(0), template_words, []
    template_matches = {run.a + i for run in runs for i in range(run.size)}
    block_matches = {run.b + i for run in runs for i in range(run.size)}
    span = slice(runs[0].b, runs[-1].b + runs[-1].size)
    missing = [
        word for i, word in enumerate(template_words) if i not in template_matches
    ]
    return (
        span,
        missing,
        [block[i] for i in range(span.start, span.stop) if i not in block_matches],
    )


def _contradicts_template(missing: list[str], added: list[str]) -> bool:
    version_mismatch = any(word[0].isdigit() for word in missing)
    return version_mismatch or not DISTINGUISHING_WORDS.isdisjoint([*missing, *added])

"""SimHash fingerprints of word windows and Hamming distance search, using built-in Spark functions.

Fingerprinting uses plain 64-bit arithmetic within a single codegen stage. It does not explode to
one row per word or bit, and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Block width and bit flip limit for a compact index. Blocks are narrowed to stay within the limit.
_COMPACT_BLOCK_BITS, _COMPACT_FLIPS = 16, 2


def compute_window_fingerprints(df: DataFrame, max_width: int) -> DataFrame:
    """Return a row with `start` and `fingerprint` for every `stride`-th window of `width` `features`.

    `features` is an array of hashes and `start` is zero-based. A fingerprint bit is set if it is
    set in more than half of the window's hashes. `width` must not exceed `max_width`.

    All 64 bit positions are counted in parallel with bit-sliced counters: bit plane `n` holds bit
    `n` of all 64 counts, and full adders reduce the hashes to these planes. The counters start at
    an offset that makes a majority carry into the top plane, which becomes the fingerprint.
    """
    windows = df.filter("size(features) >= width").selectExpr(
        "*", "explode(sequence(0, size(features) - width, stride)) AS start"
    )
    passthrough_cols = windows.columns
    top_bit = (max_width // 2).bit_length()
    offset_sql = f"{1 << top_bit} - 1 - shiftright(width, 1)"
    hash_exprs = {
        f"vote_{n}": f"coalesce(get(window, {n}), 0L)" for n in range(max_width)
    }
    offset_bit_exprs = {
        f"digit_{n}": f"shiftright(shiftleft(head, {63 - n}), 63)"
        for n in range(top_bit)
    }
    summed = windows.selectExpr(
        "*",
        "slice(features, start + 1, width) AS window",
        f"coalesce({offset_sql}, 0L) AS head",
    ).withColumns(
        {name: F.expr(sql) for name, sql in (hash_exprs | offset_bit_exprs).items()}
    )
    bit_planes = [[name] for name in offset_bit_exprs] + [[]]
    bit_planes[0] += hash_exprs
    column_names = (f"bits_{n}" for n in count())
    while any(len(plane) > 1 for plane in bit_planes[:top_bit]):
        adder_exprs, bit_planes = _build_adder_layer(bit_planes, column_names)
        summed = summed.withColumns(
            {name: F.expr(sql) for name, sql in adder_exprs.items()}
        )
    return summed.selectExpr(
        *passthrough_cols, f"{' | '.join(bit_planes[top_bit])} AS fingerprint"
    )


def _build_adder_layer(
    bit_planes: list[list[str]], column_names: Iterator[str]
) -> tuple[dict[str, str], list[list[str]]]:
    """Apply carry-save adders to all but the top plane, returning their SQL and the reduced planes."""
    adder_exprs = {}
    reduced = [[] for _ in bit_planes[1:]] + [list(bit_planes[-1])]
    for bit, terms in enumerate(bit_planes[:-1]):
        sum_carry_pairs = [
            (f"{a} ^ {b} ^ {c}", f"({a} & {b}) | ({c} & ({a} ^ {b}))")
            for a, b, c in zip(terms[::3], terms[1::3], terms[2::3])
        ]
        remaining = terms[3 * len(sum_carry_pairs) :]
        if len(terms) == 2 and all(
            len(lower_plane) < 2 for lower_plane in bit_planes[:bit]
        ):
            sum_carry_pairs = [(" ^ ".join(terms), " & ".join(terms))]
            remaining = []
        reduced[bit] += remaining
        for outputs in sum_carry_pairs:
            for target_bit, sql in enumerate(outputs, bit):
                reduced[target_bit].append(name := next(column_names))
                adder_exprs[name] = sql
    return adder_exprs, reduced


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints within `radius` bits differ by at most `radius // blocks` bits in one of their
    `blocks`. The indexed side is keyed by all such variants of each block, so looking up a
    fingerprint's own blocks finds every neighbour. Fewer blocks make a larger but more selective
    index. With `vary_probes`, a fingerprint is keyed by its own blocks only, and the probes look
    up the variants. The set of neighbours depends only on the radius.
    """

    radius: int = 11
    blocks: int = 6
    vary_probes: bool = False

    def __post_init__(self):
        if not (2 <= self.blocks <= FINGERPRINT_BITS and self.radius >= 0):
            raise ValueError(
                f"needs 2 to {FINGERPRINT_BITS} blocks and a radius of 0 or more"
            )

    @property
    def rows_per_fingerprint(self) -> int:
        """Number of index rows per fingerprint."""
        return self.blocks * (1 if self.vary_probes else len(self._flips()))

    def compact(self) -> "HammingIndex":
        """Return an index for large inputs, with fewer rows per fingerprint but more lookups per probe."""
        n_blocks = max(
            self.radius // (_COMPACT_FLIPS + 1) + 1,
            FINGERPRINT_BITS // _COMPACT_BLOCK_BITS,
        )
        return HammingIndex(self.radius, min(n_blocks, self.blocks), vary_probes=True)

    def neighbours(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Join each row of `probes` to every `neighbour` of the same `width` in `indexed`.

        Both sides need `width` and `fingerprint`. A pair appears once per matching block. The
        index is broadcast, so callers must limit the size of `indexed` using `rows_per_fingerprint`.
        """
        fingerprints = indexed.select("width", "fingerprint").distinct()
        # Collect one array per key, which is much faster to scan than the equivalent join rows.
        index = (
            self._keyed(fingerprints, varied=not self.vary_probes)
            .groupBy("key")
            .agg(F.collect_list("fingerprint").alias("filed"))
        )
        return (
            self._keyed(probes, varied=self.vary_probes)
            .join(F.broadcast(index), "key")
            .select(*probes.columns, F.explode("filed").alias("neighbour"))
            .filter(f"bit_count(fingerprint ^ neighbour) <= {self.radius:d}")
        )

    def _keyed(self, df: DataFrame, varied: bool) -> DataFrame:
        """Explode to one row with a join `key` per fingerprint block, or per variant if `varied`."""
        keyed = df.withColumn(
            "key", F.explode(F.array(*map(self._key, range(self.blocks))))
        )
        if not varied:
            return keyed
        flip_mask = F.expr(
            f"explode(array({', '.join(f'{mask}L' for mask in self._flips())}))"
        )
        return (
            keyed.withColumn("flip", flip_mask)
            .withColumn("key", F.expr("key ^ flip"))
            .drop("flip")
        )

    @property
    def _widest_block(self) -> int:
        return -(-FINGERPRINT_BITS // self.blocks)

    def _bits(self, block: int) -> range:
        return range(
            FINGERPRINT_BITS * block // self.blocks,
            FINGERPRINT_BITS * (block + 1) // self.blocks,
        )

    def _flips(self) -> list[int]:
        """Return XOR masks for the widest block. On narrower blocks, extra masks only yield unused keys."""
        positions = range(self._widest_block)
        flip_counts = range(self.radius // self.blocks + 1)
        return [
            sum(1 << bit for bit in bits)
            for n in flip_counts
            for bits in combinations(positions, n)
        ]

    def _key(self, block: int) -> Column:
        """Bit-pack the window width, block index and block value into a single join key."""
        bits = self._bits(block)
        value_bits = self._widest_block
        width_shift = value_bits + (self.blocks - 1).bit_length()
        value_sql = (
            f"(shiftrightunsigned(fingerprint, {bits.start}) & {(1 << len(bits)) - 1}L)"
        )
        return F.expr(
            f"shiftleft(bigint(width), {width_shift}) | {block << value_bits}L | {value_sql}"
        )

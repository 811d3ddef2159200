"""Range joins and range lookups by binning.

A point-in-range join has no equality key, so Spark would plan it as a
nested loop. Here every range is cut at fixed ``2**bits`` boundaries into the
bins it touches, and a point joins only the ranges of its own bin
(``point >> bits == bin``) before the exact ``start <= point <= end`` test. A
point lies in one bin, so a (point, range) pair is produced once.

For disjoint ranges the bin table has at most ``#ranges + domain / 2**bits``
rows, a bound that does not grow with the point table. ``prepare_ranges``
runs one job over the ranges that counts the bin rows for every candidate
width arithmetically (nothing is exploded yet), checks that the ranges are
disjoint when asked, and measures how many ranges start in one bin. It widens
the bins when a few very wide ranges would replicate too much, narrows them
when narrow ranges crowd a bin, and marks the table for broadcast only when
its measured size fits the budget; beyond it the join is a shuffle join that
adaptive execution may still split when keys are skewed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.functions.ipv4 import IP_NUM_MAX
from linesift.operators.neighbours import with_neighbour

DEFAULT_BITS = 16
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
_CANDIDATE_BITS = (8, 12, 16, 20, 24, 28, 32, 40, 48)
_CROWD_BITS = (DEFAULT_BITS,)
COARSE_BITS = 24
#: From ``2**_COARSE_TOP`` on, the overlap check uses bins of ``2**_FAR_BITS``, so that no range meets many.
_COARSE_TOP, _FAR_BITS = 34, 48
MAX_CROWD = 64
_ROW_OVERHEAD_BYTES = 64


class OverlappingRangesError(ValueError):
    """Raised when a one-label lookup is asked of ranges that overlap."""


@dataclass(frozen=True)
class BinPart:
    """Ranges of one width class cut into ``2**bits`` bins, ready to be joined with points."""

    bins: DataFrame
    bits: int
    rows: int
    broadcast: bool

    def side(self) -> DataFrame:
        """The bin table, hinted for broadcast when its measured size allows."""
        return F.broadcast(self.bins) if self.broadcast else self.bins


@dataclass(frozen=True)
class BinnedRanges:
    """Ranges cut into bins: one part, or two width classes when one bin width cannot serve all ranges."""

    parts: tuple[BinPart, ...]
    ranges: int
    start: str
    end: str

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts)

    @property
    def broadcast(self) -> bool:
        return all(p.broadcast for p in self.parts)

    def persisted(self) -> BinnedRanges:
        """A copy whose bin tables are kept in memory (they are small: their size was measured)."""
        kept = tuple(replace(p, bins=p.bins.persist(StorageLevel.MEMORY_AND_DISK)) for p in self.parts)
        return replace(self, parts=kept)


def prepare_ranges(
    ranges: DataFrame,
    start: str = "start_num",
    end: str = "end_num",
    domain: tuple[int, int] = (0, IP_NUM_MAX),
    bits: int | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    replication_budget: int | None = None,
    require_disjoint: bool = False,
    order: list[str] | None = None,
    dedupe: bool = False,
    max_crowd: int = MAX_CROWD,
) -> BinnedRanges:
    """Cut ``ranges`` into bins over ``domain``, where the points lie; ranges with start > end are dropped.

    Ranges outside ``domain`` get no bins, since no point can match them, but
    the check for disjoint ranges covers them all. ``bits`` fixes the bin width;
    by default the narrowest width whose bin table stays within
    ``replication_budget`` rows (default ``8 * #ranges + 2**20``) is chosen,
    starting from 16 bits. With ``require_disjoint`` the ranges must not
    share a point, or ``OverlappingRangesError`` is raised. With ``dedupe``,
    rows equal in (start, end, ``order``) are one range: the bin table is
    deduplicated, and the measuring job skips such neighbours instead of
    paying a shuffle for a distinct.

    One job over the ranges measures everything: the ranges are cut into
    coarse bins (see ``_coarse_bin``), neighbours in
    (start, end, ``order``) order are compared inside each coarse bin, and
    each range adds its bin counts for every candidate width from the row of
    its first coarse bin. Any two overlapping ranges share a coarse bin, and
    within a bin some pair of neighbours overlaps whenever any pair does, so
    the check is exact without a single-partition window.

    When neither a wider nor a narrower single width works - very wide ranges
    forbid narrow bins, crowded narrow ranges forbid wide ones - the ranges
    are split by width: narrow ones go to fine bins chosen so that at most
    ``max_crowd`` start in one bin, the rest keep the wide bins. Joins then
    probe both parts; each part is still an equi-join.
    """
    lo, hi = domain
    s = F.greatest(F.col(start), F.lit(lo))
    e = F.least(F.col(end), F.lit(hi))
    valid = ranges.where(F.col(start) <= F.col(end))
    inside = (F.col(end) >= lo) & (F.col(start) <= hi)
    usable = valid.where(inside)

    strings = [c for c, t in usable.dtypes if t == "string"]
    payload = sum((F.coalesce(F.length(F.col(c)), F.lit(0)) for c in strings), F.lit(0))
    tie_break = [F.col(c) for c in (order or [])]
    coarse_bins = F.sequence(_coarse_bin(F.col(start)), _coarse_bin(F.col(end)))
    coarse = valid.withColumn("_cbin", F.explode(coarse_bins))
    w = Window.partitionBy("_cbin").orderBy(F.col(start), F.col(end), *tie_break)
    clash = F.col(start) <= F.lag(F.col(end)).over(w)
    repeat = F.lit(False)
    if dedupe:
        same = [F.col(c).eqNullSafe(F.lag(F.col(c)).over(w)) for c in [start, end, *(order or [])]]
        repeat = same[0]
        for cond in same[1:]:
            repeat = repeat & cond
        clash = clash & ~repeat
    # Ranges starting in the same bin, per candidate width. Partitioning by
    # the coarse bin first lets these windows reuse the coarse shuffle.
    marked = coarse.withColumn("_clash", clash).withColumn("_repeat", repeat)
    for b in _CROWD_BITS:
        marked = marked.withColumn(
            f"_crowd{b}", F.count(F.lit(1)).over(Window.partitionBy("_cbin", F.shiftright(F.col(start), b)))
        )
    marked = marked.withColumn("_first", inside & (F.col("_cbin") == _coarse_bin(F.col(start))))
    first = F.col("_first")
    stats = marked.agg(
        F.count(F.when(first, F.lit(1))).alias("n"),
        F.count(F.when(F.col("_clash"), F.lit(1))).alias("clashes"),
        F.count(F.when(F.col("_repeat"), F.lit(1))).alias("repeats"),
        *[F.coalesce(F.max(f"_crowd{b}"), F.lit(0)).alias(f"crowd{b}") for b in _CROWD_BITS],
        F.coalesce(F.avg(F.when(first, payload)), F.lit(0.0)).alias("payload"),
        *[
            F.coalesce(F.sum(F.when(first, _bins_touched(s, e, b))), F.lit(0.0)).alias(f"b{b}")
            for b in _CANDIDATE_BITS
        ],
    ).first()
    if require_disjoint and stats["clashes"]:
        raise OverlappingRangesError("ranges overlap; a one-label lookup would be ambiguous")

    n = int(stats["n"])
    payload_bytes = float(stats["payload"])
    # Identical ranges sit next to each other in the measuring sort, so no
    # repeat seen there means nothing to deduplicate: skip that shuffle.
    needs_dedupe = dedupe and int(stats["repeats"]) > 0
    distinct = usable.dropDuplicates([start, end, *(order or [])]) if needs_dedupe else usable

    def part(rows_df: DataFrame, b: int, rows: int) -> BinPart:
        bins = rows_df.withColumn("_bin", F.explode(F.sequence(F.shiftright(s, b), F.shiftright(e, b))))
        return BinPart(bins, b, rows, rows * (_ROW_OVERHEAD_BYTES + payload_bytes) <= max_broadcast_bytes)

    def bin_rows(b: int) -> int:
        if b in _CANDIDATE_BITS:
            return int(stats[f"b{b}"])
        return int(usable.select(F.sum(_bins_touched(s, e, b))).first()[0] or 0)

    if bits is not None:
        return BinnedRanges((part(distinct, bits, bin_rows(bits)),), n, start, end)

    budget = replication_budget if replication_budget is not None else 8 * n + (1 << 20)
    fitting = [b for b in _CANDIDATE_BITS if b >= DEFAULT_BITS and stats[f"b{b}"] <= budget]
    bits = fitting[0] if fitting else _CANDIDATE_BITS[-1]
    # Many narrow ranges starting in one bin would give every point there
    # many candidates; go narrower while the replication budget allows.
    # The crowd at the default width comes with the measuring job; a
    # narrower width is measured only when it is needed.
    crowd = int(stats[f"crowd{bits}"]) if bits in _CROWD_BITS else _crowd(usable, start, bits)
    while bits > _CANDIDATE_BITS[0] and crowd > max_crowd:
        narrower = _CANDIDATE_BITS[_CANDIDATE_BITS.index(bits) - 1]
        if stats[f"b{narrower}"] > budget:
            break
        bits = narrower
        crowd = _crowd(usable, start, bits)
    if crowd <= max_crowd or bits == _CANDIDATE_BITS[0]:
        return BinnedRanges((part(distinct, bits, bin_rows(bits)),), n, start, end)

    fine, narrow_rows = _fine_width(usable, s, e, start, bits, max_crowd)
    narrow = (e - s) < F.lit(1 << (fine + _NARROW_SPAN_BITS))
    wide_rows = int(usable.where(~narrow).select(F.sum(_bins_touched(s, e, bits))).first()[0] or 0)
    parts = (part(distinct.where(narrow), fine, narrow_rows), part(distinct.where(~narrow), bits, wide_rows))
    return BinnedRanges(parts, n, start, end)


_NARROW_SPAN_BITS = 3


def _coarse_bin(x: Column) -> Column:
    """A bin number that never falls as ``x`` grows: fine up to ``2**_COARSE_TOP``, wide on either side."""
    far = F.shiftright(x, _FAR_BITS)
    return (
        F.when(x < 0, far)
        .when(x < (1 << _COARSE_TOP), F.shiftright(x, COARSE_BITS))
        .otherwise(far + (1 << (_COARSE_TOP - COARSE_BITS)))
    )


def _bins_touched(s: Column, e: Column, bits: int) -> Column:
    """How many ``2**bits`` bins a range meets, as a double: sums over wide ranges exceed a BIGINT."""
    return (F.shiftright(e, bits) - F.shiftright(s, bits) + 1).cast("double")


def _crowd(usable: DataFrame, start: str, bits: int) -> int:
    """Most ranges starting in one ``2**bits`` bin."""
    per_bin = usable.groupBy(F.shiftright(F.col(start), bits)).agg(F.count(F.lit(1)).alias("_c"))
    return int(per_bin.agg(F.coalesce(F.max("_c"), F.lit(0))).first()[0])


def _fine_width(usable: DataFrame, s: Column, e: Column, start: str, wide_bits: int, max_crowd: int) -> tuple[int, int]:
    """The widest bin width below ``wide_bits`` at which the narrow ranges are not crowded.

    A range is narrow at width ``f`` when it spans less than
    ``2**(f + _NARROW_SPAN_BITS)`` addresses (so at most a few fine bins).
    One job measures, for every candidate ``f``, the crowd and bin rows of
    the ranges narrow at ``f``. Returns ``(f, bin rows of the narrow part)``.
    """
    candidates = [b for b in _CANDIDATE_BITS if b < wide_bits]
    fb = F.col("_f")

    def shr(value: Column) -> Column:
        return F.call_function("shiftright", value, fb)

    span_limit = F.call_function("shiftleft", F.lit(1).cast("long"), fb + _NARROW_SPAN_BITS)
    tagged = usable.withColumn("_f", F.explode(F.array(*[F.lit(b) for b in candidates]))).where((e - s) < span_limit)
    per_bin = tagged.groupBy(fb, shr(F.col(start)).alias("_sb")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(shr(e) - shr(s) + 1).alias("_r")
    )
    measured = {r["_f"]: (int(r["crowd"]), int(r["rows"])) for r in per_bin.groupBy("_f").agg(
        F.max("_c").alias("crowd"), F.sum("_r").alias("rows")
    ).collect()}
    for f in sorted(candidates, reverse=True):
        crowd, rows = measured.get(f, (0, 0))
        if crowd <= max_crowd:
            return f, rows
    f = candidates[0]
    return f, measured.get(f, (0, 0))[1]


def _match(points: DataFrame, point: str, part: BinPart, table: BinnedRanges) -> tuple[DataFrame, DataFrame, Column]:
    p = points.withColumn("_pbin", F.shiftright(F.col(point), part.bits))
    r = part.side()
    cond = (p["_pbin"] == r["_bin"]) & (p[point] >= r[table.start]) & (p[point] <= r[table.end])
    return p, r, cond


def range_join(points: DataFrame, point: str, table: BinnedRanges, how: str = "inner") -> DataFrame:
    """Pair each point with every range containing it (``how='left'`` keeps unmatched points).

    With two parts the inner pairs of each part are unioned; a left join
    needs disjoint ranges then and goes through ``range_lookup``.
    """
    if len(table.parts) == 1:
        p, r, cond = _match(points, point, table.parts[0], table)
        return p.join(r, cond, how).drop("_pbin", "_bin")
    if how != "inner":
        raise ValueError("a range table in two parts supports inner joins; use range_lookup for labels")
    joined = None
    for part in table.parts:
        p, r, cond = _match(points, point, part, table)
        one = p.join(r, cond, "inner").drop("_pbin", "_bin")
        joined = one if joined is None else joined.unionByName(one)
    return joined


def range_anti_join(points: DataFrame, point: str, table: BinnedRanges) -> DataFrame:
    """Points that no range contains."""
    for part in table.parts:
        p, r, cond = _match(points, point, part, table)
        points = p.join(r, cond, "left_anti").drop("_pbin")
    return points


def range_lookup(
    points: DataFrame, point: str, table: BinnedRanges, label: str, default: str | Column, out: str | None = None
) -> DataFrame:
    """Label each point with its range's ``label``, or ``default`` when none contains it.

    The ranges must be disjoint (prepare them with ``require_disjoint=True``),
    so every point keeps exactly one row. With two parts, the point meets
    each part in turn and keeps the label it found.
    """
    out = out or label
    keep = list(points.columns)
    fallback = default if isinstance(default, Column) else F.lit(default)
    if len(table.parts) == 1:
        joined = range_join(points, point, table, how="left")
        return joined.select(*keep, F.coalesce(F.col(label), fallback).alias(out))
    current = points
    for i, part in enumerate(table.parts):
        p = current.withColumn("_pbin", F.shiftright(F.col(point), part.bits))
        r = part.side().select(
            F.col("_bin").alias(f"_b{i}"),
            F.col(table.start).alias(f"_s{i}"),
            F.col(table.end).alias(f"_e{i}"),
            F.col(label).alias(f"_l{i}"),
        )
        cond = (p["_pbin"] == r[f"_b{i}"]) & (p[point] >= r[f"_s{i}"]) & (p[point] <= r[f"_e{i}"])
        current = p.join(r, cond, "left").drop("_pbin", f"_b{i}", f"_s{i}", f"_e{i}")
    labels = [F.col(f"_l{i}") for i in range(len(table.parts))]
    return current.select(*keep, F.coalesce(*labels, fallback).alias(out))


def merge_ranges(ranges: DataFrame, group: list[str], start: str = "start_num", end: str = "end_num") -> DataFrame:
    """The fewest ranges per ``group`` that cover the same whole numbers: ``*group, start, end``.

    Ranges that overlap, repeat, contain or directly follow one another are
    joined; those with start > end cover nothing. A range starts a new run when
    it lies beyond all before it. That is found per group and coarse bin of the
    starts; what earlier bins reach is one number per bin, so a group that holds
    most of the ranges is spread over tasks.
    """
    keys = [*group, "_cell"]
    cells = ranges.where(F.col(start) <= F.col(end)).select(*group, start, end).withColumn("_cell", _coarse_bin(F.col(start)))

    def others(order: Column, *by: str):
        return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def with_cells(rows: DataFrame, facts: DataFrame) -> DataFrame:
        named = facts.toDF(*[f"_of_{c}" if c in keys else c for c in facts.columns])
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
        return rows.join(named, same).drop(*[f"_of_{c}" for c in keys])

    reach = cells.groupBy(*keys).agg(F.max(end).alias("_max"))
    earlier = reach.select(*keys, F.max("_max").over(others(F.asc("_cell"), *group)).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max(end).over(inside), F.col("_earlier"))
    firsts = with_cells(cells, earlier).withColumn("_before", before)
    firsts = firsts.where(F.col("_before").isNull() | (F.col(start) > F.col("_before") + 1))

    # A run ends where everything before the next run ends; the last one ends with its group.
    next_in_cell = F.lead("_before").over(Window.partitionBy(*keys).orderBy(start))
    heads = firsts.groupBy(*keys).agg(F.min_by("_before", start).alias("_head"))
    heads = reach.select(*keys, "_max").join(heads.toDF(*[f"_h_{c}" for c in heads.columns]), [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in keys], "left")
    following = Window.partitionBy(*group).orderBy("_cell").rowsBetween(1, Window.unboundedFollowing)
    later = heads.select(
        *keys,
        F.coalesce(F.first("_h__head", ignorenulls=True).over(following), F.max("_max").over(Window.partitionBy(*group))).alias("_later"),
    )
    runs = with_cells(firsts.withColumn("_next", next_in_cell), later)
    return runs.select(*group, start, F.coalesce("_next", "_later").alias(end))


def gaps_between(ranges: DataFrame, start: str = "start_num", end: str = "end_num") -> DataFrame:
    """Longest runs of whole numbers from 0 up that no range covers: ``start, end``; the last one has no end (NULL)."""
    below_all = ranges.sparkSession.createDataFrame([(-1, -1)], f"{start} long, {end} long")
    covered = merge_ranges(ranges.select(start, end).union(below_all), [], start, end)
    seen = with_neighbour(covered, [], [start], [], _coarse_bin(F.col(start)), "_next")
    gaps = seen.select((F.col(end) + 1).alias(start), (F.col(f"_next.{start}") - 1).alias(end))
    return gaps.where(F.col(end).isNull() | (F.col(start) <= F.col(end)))


def overlapping_pairs(
    ranges: DataFrame, table: BinnedRanges, key: list[str], left: str = "a_", right: str = "b_"
) -> DataFrame:
    """Every unordered pair of ranges sharing at least one point, listed once.

    Two ranges overlap exactly when the later-starting one starts inside the
    other, so the pairs are a range join of range starts against the binned
    ranges: no pair inside a bin is formed unless it overlaps. ``key`` orders a
    pair; the member sorting first is ``left``. ``ranges`` must be the
    deduplicated table ``table`` was prepared from.
    """
    s, e = table.start, table.end
    starts = ranges.where(F.col(s) <= F.col(e)).select(*[F.col(c).alias(right + c) for c in key])
    probe = starts.withColumn("_point", F.col(right + s))
    a_key = F.struct(*[F.col(left + c) for c in key])
    b_key = F.struct(*[F.col(right + c) for c in key])
    cols = [F.col(left + c) for c in key] + [F.col(right + c) for c in key]
    pairs = None
    for part in table.parts:
        a = part.side().select(*[F.col(c).alias(left + c) for c in key], "_bin")
        p = probe.withColumn("_pbin", F.shiftright(F.col("_point"), part.bits))
        cond = (
            (p["_pbin"] == a["_bin"])
            & (F.col(left + s) <= F.col("_point"))
            & (F.col("_point") <= F.col(left + e))
            & ((F.col(left + s) < F.col(right + s)) | (a_key < b_key))
        )
        one = p.join(a, cond, "inner").select(*cols)
        pairs = one if pairs is None else pairs.unionByName(one)
    return pairs

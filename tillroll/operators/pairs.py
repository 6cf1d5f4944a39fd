"""Exact item co-occurrence counts that avoid generating every pair in a basket.

Items that provably cannot appear in the result are pruned first. The rest are paired within a task and
aggregated map-side before the shuffle. Large baskets are split into chunks processed by different tasks, so
they are never collected in full and never skipped.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.concurrency import run_concurrently
from tillroll.operators.lookups import filter_by_keys, fits_broadcast, join_lookup
from tillroll.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

# Upper bound on the average number of items per chunk.
CHUNK_ITEMS = 128

# Number of rows a task can group by basket without spilling.
_ROWS_PER_TASK = 1_000_000

# Number of highest-mass items paired first to get a lower bound on the weight of the top pairs.
_PROBE_ITEMS = 32
_MASK_BITS = 63


def _count_items(items: Column) -> Column:
    """Return each distinct `item` in a short array with its number of occurrences, `copies`."""

    def to_line(item: Column) -> Column:
        copies = size(items) - size(array_remove(items, item))
        return struct(item.alias("item"), copies.cast("bigint").alias("copies"))

    return transform(array_distinct(items), to_line)


class Baskets:
    """Basket contents aggregated into `lines`: one row per `basket` and `item`, with its number of `copies`.

    `whole` stores each basket of up to `CHUNK_ITEMS` rows as one array of lines, so it can be paired without another
    shuffle. `loose` stores the remaining baskets as one row per line. `count` is the total number of baskets.

    `rows` is scanned more than once, so it should be cheap to read.
    """

    def __init__(self, rows: DataFrame):
        spark, rows = rows.sparkSession, rows.dropna()
        # One row per oversized basket, plus one row with a null `basket` that aggregates all the others.
        sizes = (
            rows.groupBy("basket")
            .count()
            .groupBy(when(col("count") > CHUNK_ITEMS, col("basket")).alias("basket"))
            .agg(F.sum("count").alias("rows"), count("*").alias("baskets"))
        )
        sizes = materialize(sizes, "basket-sizes")
        [[row_count, self.count]] = (
            sizes.agg(F.sum("rows"), F.sum("baskets")).fillna(0).collect()
        )
        small, oversized = (
            filter_by_keys(
                rows, sizes.dropna().drop("baskets"), "basket", how, rows_per_key="rows"
            )
            for how in ("left_anti", "left_semi")
        )

        num_partitions = max(
            row_count // _ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        grouped = (
            small.repartition(num_partitions, "basket")
            .groupBy("basket")
            .agg(collect_list("item").alias("items"))
        )
        nested = grouped.select("basket", _count_items(col("items")).alias("lines"))
        flat = oversized.groupBy("basket", "item").agg(count("*").alias("copies"))
        writes = [
            partial(materialize, df, "basket-lines", HIGH_COMPRESSION_CODEC)
            for df in (nested, flat)
        ]
        self.whole, self.loose = run_concurrently(spark, writes)
        self.lines = self.whole.select("basket", inline("lines")).unionByName(
            self.loose
        )

    @cached_property
    def large(self) -> DataFrame | None:
        """The `basket`, `size` and number of `chunks` of each multi-chunk basket, or None if there are none."""
        sizes = self.loose.groupBy("basket").agg(count("*").alias("size"))
        large = materialize(sizes.filter(col("size") > CHUNK_ITEMS), "large-baskets")
        return (
            None
            if large.isEmpty()
            else large.withColumn("chunks", ceil(col("size") / CHUNK_ITEMS))
        )


def _gather(lines: DataFrame, *keys: str) -> DataFrame:
    """Collect lines into a `partners` array per group.

    Repartitioning first skips map-side aggregation, which would save nothing because the lines are distinct.
    """
    partners = collect_list(struct("item", "copies", "is_anchor"))
    return lines.repartition(*keys).groupBy(*keys).agg(partners.alias("partners"))


def _build_chunk_pairs(lines: DataFrame, large: DataFrame | None) -> DataFrame:
    """Return bounded `guests` and `partners` arrays that pair each anchor in `guests` with each basket item once."""
    if large is None:
        return _gather(lines, "basket").select(
            col("partners").alias("guests"), "partners"
        )

    joined = join_lookup(lines, large, "basket", rows_per_key="size")
    chunked_lines = joined.dropna(subset="chunks").withColumn(
        "chunk", pmod(xxhash64("item"), col("chunks"))
    )
    chunks = _gather(chunked_lines, "basket", "chunks", "chunk")
    chunk_pairs = (
        chunks.select(
            "basket",
            "chunks",
            F.filter("partners", lambda line: line["is_anchor"]).alias("guests"),
        )
        .filter(size("guests") > 0)
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .repartition("basket", "chunks", "chunk")
        .join(chunks, ["basket", "chunks", "chunk"])
    )
    return _build_chunk_pairs(joined.filter(col("chunks").isNull()), None).unionByName(
        chunk_pairs.select("guests", "partners")
    )


def _pair_lines(lines: DataFrame, large: DataFrame | None) -> DataFrame:
    """Pair each line flagged `is_anchor` (as `guest`) with every line in the same basket (as `partner`)."""
    return (
        _build_chunk_pairs(lines, large)
        .select(explode("guests").alias("guest"), "partners")
        .filter(col("guest")["is_anchor"])
        .select("guest", explode("partners").alias("partner"))
    )


def _pair_items(
    baskets: Baskets, items: DataFrame, large: DataFrame | None
) -> DataFrame:
    """Pair lines like `_pair_lines`, restricted to `items` (columns `item`, `baskets` count and `is_anchor`).

    If `items` is small enough to broadcast, `baskets.whole` is paired without a shuffle.
    """

    def join_items(lines: DataFrame) -> DataFrame:
        return join_lookup(lines, items, "item", "inner", rows_per_key="baskets")

    anchor_flags = items.drop("baskets")
    line = struct("item", "copies", "is_anchor")
    if not fits_broadcast(anchor_flags):
        return _pair_lines(join_items(baskets.lines), large)
    return (
        baskets.whole.filter(size("lines") > 1)
        .select(inline("lines"), "lines")
        .join(broadcast(anchor_flags.filter("is_anchor")), "item")
        .select(line.alias("guest"), "lines")
        .select("guest", inline("lines"))
        .join(broadcast(anchor_flags), "item")
        .select("guest", line.alias("partner"))
        .unionByName(_pair_lines(join_items(baskets.loose), large))
    )


def _compute_pair_weights(line_pairs: DataFrame) -> DataFrame:
    """Sum the products of `copies` as `weight` for each pair `item_a` < `item_b` with at least one anchor."""
    anchor, partner = col("guest"), col("partner")
    return (
        line_pairs.filter(~partner["is_anchor"] | (anchor["item"] < partner["item"]))
        .groupBy(
            least(anchor["item"], partner["item"]).alias("item_a"),
            greatest(anchor["item"], partner["item"]).alias("item_b"),
        )
        .agg(F.sum(anchor["copies"] * partner["copies"]).alias("weight"))
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return each pair `item_a` < `item_b` that occurs in at least `min_baskets` baskets.

    The `baskets` column is the pair's support count; `baskets_a` and `baskets_b` are those of its items.

    A frequent pair must occur in a basket outside the `min_baskets - 1` largest, so those need not be expanded into
    pairs. Instead, a bitmask per item records which of them contain it, and each pair adds its number of shared bits.
    """
    lines, large = baskets.lines, baskets.large
    masked_baskets = (
        []
        if large is None
        else large.orderBy(desc("size"), "basket").take(
            min(min_baskets - 1, _MASK_BITS)
        )
    )
    basket_bit = lit(0).cast("bigint")
    for position, row in enumerate(masked_baskets):
        basket_bit = when(col("basket") == row["basket"], 1 << position).otherwise(
            basket_bit
        )

    item_counts = lines.groupBy("item").agg(
        count("*").alias("baskets"), bit_or(basket_bit).alias("mask")
    )
    frequent_items = materialize(
        item_counts.filter(col("baskets") >= min_baskets), "frequent-items"
    )
    candidates = join_lookup(
        lines.filter(basket_bit == 0),
        frequent_items.drop("mask"),
        "item",
        "left_semi",
        rows_per_key="baskets",
    )
    pairs = _compute_pair_weights(
        _pair_lines(
            candidates.withColumns({"copies": lit(1), "is_anchor": lit(True)}), large
        )
    )
    return (
        pairs.filter(col("weight") + len(masked_baskets) >= min_baskets)
        .join(frequent_items.toDF("item_a", "baskets_a", "mask_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b", "mask_b"), "item_b")
        .withColumn(
            "baskets",
            col("weight") + bit_count(col("mask_a").bitwiseAND(col("mask_b"))),
        )
        .filter(col("baskets") >= min_baskets)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: unchanged, and with its `_a` and `_b` columns swapped."""
    suffix_map = {"_a": "_b", "_b": "_a"}
    swapped = [
        col(name[:-2] + suffix_map.get(name[-2:], name[-2:])).alias(name)
        for name in pairs.columns
    ]
    return pairs.select(inline(array(struct(*pairs.columns), struct(*swapped))))


def _take_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
    return symmetrize_pairs(pairs).orderBy(desc("weight"), "item_a", "item_b").limit(n)


def _find_candidate_items(baskets: Baskets, n: int) -> DataFrame:
    """Return each `item` that could be in the top `n` pairs by weight, with its `baskets` count and `is_anchor` flag.

    An item's mass is the sum of its squared copies. By the Cauchy-Schwarz inequality, a pair's weight is at most
    the geometric mean of its two masses. Pairing a few of the highest-mass items gives a weight threshold that all
    top pairs meet. One item of such a pair, its anchor, must have mass >= threshold, and the other must have
    mass >= threshold^2 / max mass. Items whose mass equals the threshold can at best tie, so they are anchors only
    if their name sorts early enough to win the tie-break.
    """
    item = col("item")
    mass = col("mass")
    copies = col("copies").cast("decimal(15,0)")
    masses = baskets.lines.groupBy(item).agg(
        F.sum(copies * copies).alias("mass"), count("*").alias("baskets")
    )
    masses = materialize(masses, "item-masses")
    probe_rows = masses.orderBy(mass.desc(), item).take(_PROBE_ITEMS)
    probe_items = masses.filter(
        item.isin([row["item"] for row in probe_rows])
    ).withColumn("is_anchor", lit(True))
    probe_pairs = _take_top_pairs(
        _compute_pair_weights(
            _pair_items(baskets, probe_items.drop("mass"), large=None)
        ),
        n,
    ).collect()

    is_anchor = lit(True)
    if probe_pairs and len(probe_pairs) == n:
        threshold = probe_pairs[-1]["weight"]
        cutoff_item = probe_pairs[-1]["item_a"]
        masses = masses.filter(
            mass >= threshold * threshold // int(probe_rows[0]["mass"])
        )
        is_anchor = (mass > threshold) | ((mass == threshold) & (item <= cutoff_item))
    return masses.select(item, "baskets", is_anchor.alias("is_anchor"))


def find_top_weighted_pairs(baskets: Baskets, n: int) -> DataFrame:
    """Return the top `n` ordered pairs (`item_a`, `item_b`) by `weight`, the sum of the products of their copies."""
    jobs = [lambda: _find_candidate_items(baskets, n), lambda: baskets.large]
    candidates, large = run_concurrently(baskets.lines.sparkSession, jobs)
    return _take_top_pairs(
        _compute_pair_weights(_pair_items(baskets, candidates, large)), n
    )

"""Find benchmark items in documents by SimHash of item-sized windows. No Python workers.

A window matches an item of its size if their fingerprints are within the radius and it holds enough
of the item's shingles, each weighted by its number of occurrences.

1. To be that similar, most shingles of a window must occur in some item of its size. Only runs of
   such windows are fingerprinted. This loses no match, and spares a fingerprint per word and size.
2. Fingerprints are looked up by multi-index hashing (Norouzi et al., 2012). Two that differ in at
   most `radius` bits differ in at most radius // BLOCKS bits of some block, and the index lists
   every such variant of every block of every item.
3. The exact similarity of the shingles' texts verifies each candidate.

No window is ever spelt out: votes and overlaps are running sums along a run, so the work grows with
a document's length and not with the items' as well. A run is a few hundred windows, or one item's
length, so a long and repetitive document is spread over many tasks.
"""

import json
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    from_json,
    getbit,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.documents import (
    select_corpus_columns,
    row_key,
    repartition_if_small,
    text_or_empty,
)
from reelmart.llm.expressions import indices, bind_once
from reelmart.operators.joins import join_lookup, narrow_to, split_by_keys
from reelmart.scratch import materialize

SHINGLE_SIZE = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ in 13 bits on average, and in over 20 once in 70.
HAMMING_RADIUS = 20
NUM_BLOCKS = 7
WINDOWS_PER_RUN = 256
MAX_BROADCAST_ROWS = 2_000_000

# A run is the windows of one document and shape that start from `first` to `last`.
_RUN_COLUMNS = ["row_key", "width", "size", "first"]
_SIGNATURE_COLUMNS = ["width", "size", "fingerprint"]
_BLOCK_MASKS = [
    sum(1 << bit for bit in range(block, 64, NUM_BLOCKS)) for block in range(NUM_BLOCKS)
]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """The best window for each document and each item (`item_id`, `text`) that it holds.

    Returns `doc_id`, `row_key`, `item_id`, `start` and `end` in words, `distance` and `similarity`.
    The last is the weight of the shingles that both have, as a share of the item's. Words are runs
    of letters and digits, in lower case. An item with fewer than `shingle` words is a single
    shingle, and one without words matches nothing. A window may reach past the end of its document.
    Texts are searched whole, however long and however full of items, and of equally good windows
    the first is given. Rows with the same id and text are reported once.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    items = materialize(_fingerprint_items(benchmark, shingle))
    n_items, n_shingles, widths = items.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0)), collect_set("width")
    ).first()
    keyed = repartition_if_small(select_corpus_columns(docs)).select(
        "doc_id", row_key().alias("row_key"), "text"
    )

    hits = _find_shared_shingles(keyed, items, widths or [shingle], n_shingles)
    runs = materialize(_find_candidate_runs(hits, min_similarity))
    spans = materialize(_explode_run_shingles(keyed, runs, shingle))
    windows = materialize(_fingerprint_windows(spans))
    near = materialize(_find_items_within_radius(windows, items, n_items, radius))
    candidates = join_lookup(windows, near, _SIGNATURE_COLUMNS, spread_by="row_key")

    similarity = (col("overlap") / col("size")).alias("similarity")
    verified = _with_overlaps(candidates, spans, items).where(
        similarity >= min_similarity
    )
    match = struct("start", "end", "distance", similarity)
    best = max_by(match, struct(similarity, -col("start"), -col("end"))).alias("best")
    pairs = verified.groupBy("doc_id", "row_key", "item_id").agg(best)
    return materialize(pairs.select("doc_id", "row_key", "item_id", "best.*"))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: `doc_id`, `contaminated`, `n_items`, the best `similarity` (0 without a match)
    and the sorted `item_ids`. Options are those of `find_benchmark_items`.
    """
    found = find_benchmark_items(docs, benchmark, **options).groupBy("row_key")
    found = found.agg(
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        sort_array(collect_list("item_id")).alias("item_ids"),
    )
    rows = select_corpus_columns(docs).select("doc_id", row_key().alias("row_key"))
    return rows.join(found, "row_key", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows that hold no benchmark item, unchanged."""
    found = (
        find_benchmark_items(docs, benchmark, **options).select("row_key").distinct()
    )
    rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    if found.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(found), "row_key", "left_anti").select("row.*")
    suspects, clean = split_by_keys(rows, found)
    return clean.unionByName(suspects.join(found, "row_key", "left_anti")).select(
        "row.*"
    )


def _fingerprint_items(benchmark: DataFrame, shingle: int) -> DataFrame:
    """Per item: its `shingles`, their `width` in words, their number `size`, and a fingerprint."""
    words = benchmark.select(
        "item_id", _words(text_or_empty()).alias("words")
    ).distinct()
    width = least(F.size("words"), lit(shingle))
    items = words.where(width > 0).withColumns(
        {"width": width, "size": F.size("words") - width + 1}
    )
    items = items.withColumn(
        "shingles", _build_shingles(col("words"), lit(0), col("size"))
    )
    return items.withColumns(
        {
            "item_key": xxhash64("item_id", "words"),
            "fingerprint": _simhash(col("shingles")),
        }
    )


def _find_shared_shingles(
    docs: DataFrame, items: DataFrame, widths: list[int], rows: int
) -> DataFrame:
    """Each position at which a document has a shingle of an item, with that item's shape."""

    def hashed(texts: DataFrame, width: int, *keep: str) -> DataFrame:
        at = explode(indices(F.size("words") - width + 1)).alias("position")
        shingle = xxhash64(*(col("words")[col("position") + k] for k in range(width)))
        return texts.select("*", at).select(*keep, "position", shingle.alias("shingle"))

    # A generator hands on the words without copying them, and keeps the split from being repeated.
    texts = docs.select("row_key", explode(array(_words(col("text")))).alias("words"))
    hits = []
    for width in widths:
        known = hashed(items.where(col("width") == width), width, "width", "size")
        known = known.drop("position").distinct()
        hits.append(_matching(hashed(texts, width, "row_key"), known, "shingle", rows))
    return reduce(DataFrame.unionByName, hits)


def _find_candidate_runs(hits: DataFrame, min_similarity: float) -> DataFrame:
    """Runs that cover all windows with enough shared shingles to reach `min_similarity`."""
    at = col("at")
    size = col("size")
    position = col("position")
    length = greatest(size, lit(WINDOWS_PER_RUN))
    # The windows that hold a shingle start in one stretch of that length, or in two.
    earliest = greatest(position - size + 1, lit(0))
    stretches = [start - start % length for start in (earliest, position)]
    placed = hits.withColumn("stretch", explode(array_distinct(array(*stretches))))
    grouped = placed.groupBy("row_key", "width", "size", "stretch")
    grouped = grouped.agg(sort_array(collect_set("position")).alias("at"))

    needed = greatest(ceil(size * min_similarity - 1e-9).cast("int"), lit(1))
    dense = F.filter(
        indices(F.size(at) - needed + 1), lambda i: at[i + needed - 1] - at[i] < size
    )
    first = greatest(at[array_min("dense") + needed - 1] - size + 1, "stretch")
    last = least(at[array_max("dense")], col("stretch") + length - 1)
    found = grouped.withColumn("dense", dense).where(F.size("dense") > 0)
    return found.select(
        "row_key", "width", "size", first.alias("first"), last.alias("last")
    )


def _explode_run_shingles(
    docs: DataFrame, runs: DataFrame, max_width: int
) -> DataFrame:
    """A row per run and `position` in any of its windows, with the `shingle`; null past the end.

    A text is split once, and only the chunks of its words that some run needs leave the task.
    """
    first = col("first")
    last = col("last") + col("size") - 1
    offsets = sequence(first - first % WINDOWS_PER_RUN, last, lit(WINDOWS_PER_RUN))
    parts = runs.withColumn("offset", explode(offsets))
    wanted = parts.groupBy("row_key").agg(collect_set("offset").alias("offsets"))

    def cut(words: Column) -> Column:
        def chunk(offset: Column) -> Column:
            some = F.slice(words, offset + 1, WINDOWS_PER_RUN + max_width - 1)
            return struct(offset.alias("offset"), some.alias("words"))

        return transform("offsets", chunk)

    texts = _matching(docs, wanted, "row_key", parts.count())
    chunks = texts.select(
        "doc_id", "row_key", inline(bind_once(_words(col("text")), cut))
    )
    joined = chunks.dropDuplicates(["row_key", "offset"]).join(
        parts, ["row_key", "offset"]
    )
    offset, width = col("offset"), col("width")
    positions = sequence(
        greatest(first, offset), least(last, offset + WINDOWS_PER_RUN - 1)
    )
    words = F.slice("words", col("position") - offset + 1, width)
    shingle = when(F.size(words) == width, array_join(words, " ")).alias("shingle")
    placed = joined.withColumn("position", explode(positions))
    return placed.select("doc_id", *_RUN_COLUMNS, "position", shingle)


def _fingerprint_windows(spans: DataFrame) -> DataFrame:
    """Every window of every run, with its `start`, `end` and `fingerprint`."""
    position, size = col("position"), col("size")
    entering = when(col("shingle").isNotNull(), xxhash64("shingle"))
    a_window_apart = Window.partitionBy(*_RUN_COLUMNS, position % size).orderBy(
        position
    )
    moves = spans.repartition(*_RUN_COLUMNS).withColumn("entering", entering)
    moves = moves.withColumn("leaving", lag("entering").over(a_window_apart))

    so_far = f"OVER (PARTITION BY {', '.join(_RUN_COLUMNS)} ORDER BY position ROWS UNBOUNDED PRECEDING)"
    ones = (
        f"sum(getbit(nvl(entering, 0), {bit}) - getbit(nvl(leaving, 0), {bit})) {so_far}"
        for bit in range(64)
    )
    votes = f"count(entering) {so_far} - count(leaving) {so_far}"
    sums = moves.selectExpr("*", f"array({', '.join(ones)}) AS ones", f"{votes} AS n")
    bits = " | ".join(
        f"if(2 * ones[{bit}] > n, shiftleft(1L, {bit}), 0L)" for bit in range(64)
    )
    start = position - size + 1
    return sums.where(start >= col("first")).select(
        *("doc_id", *_RUN_COLUMNS, start.alias("start")),
        (start + col("n") + col("width") - 1).cast("int").alias("end"),
        expr(bits).alias("fingerprint"),
    )


def _find_items_within_radius(
    windows: DataFrame, items: DataFrame, n_items: int, radius: int
) -> DataFrame:
    """Per distinct `_SHAPE` of the windows, the items within the radius and their `distance`."""
    variants = _build_block_probes(radius // NUM_BLOCKS)
    index = items.select(
        *("item_key", "item_id", "width", "size"),
        col("fingerprint").alias("item_fingerprint"),
        explode(from_json(lit(json.dumps(variants)), "array<array<long>>")).alias(
            "variant"
        ),
    )
    block, mask, flips = (col("variant")[i] for i in range(3))
    value = col("item_fingerprint").bitwiseAND(mask).bitwiseXOR(flips)
    index = index.withColumns({"block": block, "value": value}).drop("variant")
    blocks = array(
        *(col("fingerprint").bitwiseAND(_to_signed_int64(m)) for m in _BLOCK_MASKS)
    )
    probes = windows.select(_SIGNATURE_COLUMNS).distinct()
    probes = probes.select("*", posexplode(blocks).alias("block", "value"))
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    return (
        probes.join(
            _broadcast_if_small(index, n_items * len(variants)),
            ["width", "size", "block", "value"],
        )
        .select(*_SIGNATURE_COLUMNS, "item_key", "item_id", distance.alias("distance"))
        .where(col("distance") <= radius)
        .distinct()
    )


def _with_overlaps(
    candidates: DataFrame, spans: DataFrame, items: DataFrame
) -> DataFrame:
    """Add to each pair of a window and an item the `overlap` of their bags of shingles.

    A shingle that the item has w times counts in each window that holds it, unless that also holds
    its w-th last occurrence before. Those windows are a range, so one running sum serves them all.
    """
    pair = [*_RUN_COLUMNS, "item_key"]
    position = col("position")
    weights = items.select("item_key", explode("shingles").alias("shingle"))
    weights = materialize(
        weights.groupBy("item_key", "shingle").agg(F.count("*").alias("weight"))
    )
    tried = spans.join(candidates.select(pair).distinct(), _RUN_COLUMNS)
    shared = join_lookup(tried, weights, ["item_key", "shingle"], spread_by="row_key")

    repeat = row_number().over(Window.partitionBy(*pair, "shingle").orderBy(position))
    shared = shared.withColumn("turn", repeat % col("weight"))
    blocker = lag(position).over(
        Window.partitionBy(*pair, "shingle", "turn").orderBy(position)
    )
    ranges = shared.withColumn("since", greatest(blocker, position - col("size")) + 1)
    ends = stack(lit(2), "since", lit(1), position + 1, lit(-1)).alias("start", "step")
    steps = candidates.unionByName(ranges.select(*pair, ends), allowMissingColumns=True)
    overlap = F.sum("step").over(Window.partitionBy(*pair).orderBy("start"))
    return steps.withColumn("overlap", overlap).where(col("step").isNull())


def _matching(rows: DataFrame, lookup: DataFrame, key: str, count: int) -> DataFrame:
    """Join rows of the whole corpus, few of which match, to a lookup that holds `count` values.

    If that is too large to broadcast, only the rows that pass a filter of its keys are shuffled.
    """
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key)
    lookup = materialize(lookup)
    return join_lookup(materialize(narrow_to(rows, lookup.select(key))), lookup, key)


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast a side whose narrow rows were counted and are few; else both sides are shuffled."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, start: Column, count: Column) -> Column:
    return transform(
        indices(count),
        lambda i: array_join(F.slice(words, start + i + 1, col("width")), " "),
    )


def _simhash(shingles: Column) -> Column:
    """Each bit is set if over half of the shingles' hashes have it."""

    def vote(hashes: Column, bit: Column) -> Column:
        ones = aggregate(hashes, lit(0), lambda n, value: n + getbit(value, bit))
        place = call_function("shiftleft", lit(1).cast("long"), bit)
        return when(2 * ones > F.size(hashes), place).otherwise(0)

    return bind_once(
        transform(shingles, lambda shingle: xxhash64(shingle)),
        lambda hashes: aggregate(
            indices(lit(64)),
            lit(0).cast("long"),
            lambda bits, b: bits.bitwiseOR(vote(hashes, b)),
        ),
    )


def _number_occurrences(shingles: Column) -> Column:
    """Number the repeats of each shingle, so that sets of them intersect as multisets do."""
    return bind_once(
        sort_array(shingles),
        lambda ordered: transform(
            ordered, lambda s, i: concat_ws("#", s, i - array_position(ordered, s))
        ),
    )


def _build_block_probes(reach: int) -> list[list[int]]:
    """For each block and each way to flip at most `reach` of its bits: block, mask and flips."""
    return [
        [block, _to_signed_int64(mask), _to_signed_int64(sum(flips))]
        for block, mask in enumerate(_BLOCK_MASKS)
        for n in range(reach + 1)
        for flips in combinations([1 << bit for bit in range(64) if mask >> bit & 1], n)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)

"""Finding benchmark items in documents, by SimHash of item-sized windows. Only built-in functions are used.

Every window that is as long as some item gets a fingerprint, from running sums of its shingles' bits.
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds all items of that length within the
radius: the fingerprints are cut into blocks, of which at least one must nearly agree. Those
candidates are verified by the weighted Jaccard similarity of their shingles.

There are dozens of windows per word of the corpus. A window in which too little weight belongs to
shingles of the benchmark as a whole can verify against no item, so it is not fingerprinted, and
stretches of text without any such shingle are passed over. That changes no result.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tenderloom.llm.documents import (
    DOCUMENT_KEY,
    extract_casefolded_words,
    select_keyed_texts,
    temp_column_name,
    sanitized_text,
    with_joined_columns,
)
from tenderloom.llm.tables import (
    MaterializedTable,
    typed_literal,
    save,
    compute_num_partitions,
)
from tenderloom.operators.joins import join_dimension

_BITS = 64

# Weights are whole multiples of the inverse of this, so that their sums are exact.
_WEIGHT_SCALE = 1024

_LEAST_STRIDE, _POSITIONS_PER_TASK = 64, 2**17

_TILE_KEY = [*DOCUMENT_KEY, "tile"]


@dataclass(frozen=True)
class MatchRules:
    """When a window matches an item.

    Shingle sets with a similarity of 0.8 differ in 10 bits on average, and in more than 17 in less
    than one case of a hundred. More `blocks` make the index smaller and less selective.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6


@dataclass(frozen=True)
class _Counters:
    """A counter for each bit of a hash, `width` bits wide, so that several are packed in a long and added at once."""

    width: int

    @classmethod
    def up_to(cls, count: int) -> "_Counters":
        """Counters with two bits to spare: one for the comparison in `fingerprint`, and the sign."""
        return cls(next(width for width in (16, 32, 64) if count < 2 ** (width - 2)))

    @property
    def _ones(self) -> Column:
        return lit(sum(1 << bit for bit in range(0, _BITS, self.width))).cast("long")

    def votes(self, hash: Column) -> list[Column]:
        """A hash's bits as counters. Long `n` holds those of bits `n`, `n + width` and so on."""
        return [
            shiftright(hash, lane).bitwiseAND(self._ones) for lane in range(self.width)
        ]

    def fingerprint(self, sums: Column, count: Column) -> Column:
        """The bits for which over half of `count` hashes voted, from the array of their summed `votes`."""
        flag = self.width - 2
        lift = (lit(2**flag - 1) - shiftright(count, 1)) * self._ones

        def with_lane(bits: Column, total: Column) -> Column:
            return shiftleft(bits, 1).bitwiseOR(
                shiftright(total + lift, flag).bitwiseAND(self._ones)
            )

        # Written out lane by lane, the generated code is so long that it runs several times slower.
        return aggregate(reverse(sums), lit(0).cast("long"), with_lane)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The distinct items with their shingles, the weight of every shingle, and the index of their blocks."""

    shingles: MaterializedTable
    weights: MaterializedTable
    index: MaterializedTable
    lengths: list[int]
    stride: int
    counters: _Counters
    greatest_weight: Column


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` of the benchmark's items found, and the best `similarity`.

    Words are runs of letters and digits, whatever their case. A shingle weighs its number of
    occurrences times its inverse frequency among the items, so wording that many items share counts
    for little. Equal items are reported under their smallest id. An item shorter than a shingle
    matches nothing; nor does a null or empty text, or one shorter than the item. A clean document
    has no ids and similarity 0. Repeated rows get the same result.
    """

    def results(found: Column) -> dict[str, Column]:
        return {
            "contaminated": found.isNotNull(),
            "item_ids": coalesce(found["item_ids"], array()),
            "similarity": coalesce(found["similarity"], lit(0.0)),
        }

    return with_joined_columns(
        docs, _find_contaminated_docs(docs, benchmark, rules).sized, results
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, unchanged."""
    clean = temp_column_name()
    marked = with_joined_columns(
        docs,
        _find_contaminated_docs(docs, benchmark, rules).sized,
        lambda found: {clean: found.isNull()},
    )
    return marked.filter(col(clean)).drop(clean)


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> MaterializedTable:
    items = _prepare_benchmark(benchmark, rules)
    texts = select_keyed_texts(docs)
    tiles = _compute_prefix_sums(
        texts, _find_candidate_tiles(texts, items, rules), items, rules
    )
    matches = _verify_candidates(
        _join_within_radius(
            _generate_candidate_windows(tiles.rows, items, rules), items, rules
        ),
        tiles.rows,
        items,
        rules,
    )
    best = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    found = best.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    found = save(found, extra_bytes=8 * size("item_ids"))
    tiles.discard()
    return found


def _explode_range(first: Column, last: Column) -> Column:
    """One row for each number from `first` to `last`, and none if `last` is smaller."""
    return explode(when(last >= first, sequence(first, last)))


def _shingle_words(rules: MatchRules) -> list[Column]:
    return [col("words")[col("at") + offset] for offset in range(rules.shingle_words)]


def _last_shingle_index(rules: MatchRules) -> Column:
    return size("words") - rules.shingle_words


def _shingle_columns(rules: MatchRules) -> list[Column]:
    words = _shingle_words(rules)
    return [concat_ws(" ", *words).alias("shingle"), xxhash64(*words).alias("hash")]


def _block_bounds(rules: MatchRules) -> list[tuple[int, int]]:
    return list(
        pairwise(_BITS * block // rules.blocks for block in range(rules.blocks + 1))
    )


def _block_key(
    length: Column, fingerprint: Column, low: Column, high: Column
) -> Column:
    """What the fingerprints of windows of one length share if they agree in the bits from `low` to below `high`."""
    top = call_function("shiftleft", fingerprint, _BITS - high)
    return xxhash64(
        length, low, call_function("shiftrightunsigned", top, _BITS - high + low)
    )


def _prepare_benchmark(benchmark: DataFrame, rules: MatchRules) -> _BenchmarkIndex:
    items = benchmark.groupBy(
        extract_casefolded_words(sanitized_text()).alias("words")
    ).agg(F.min("item_id").alias("item_id"))
    items = save(
        items.filter(_last_shingle_index(rules) >= 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    # There are at most as many lengths as the square root of twice the benchmark's words.
    lengths = sorted(
        length
        for length, in items.rows.select(_last_shingle_index(rules) + 1)
        .distinct()
        .collect()
    ) or [1]
    stride = max(_LEAST_STRIDE, lengths[-1])
    counters = _Counters.up_to(stride + lengths[-1])

    def weight(items_with_it: Column) -> Column:
        return F.round(_WEIGHT_SCALE * log1p(items.count / items_with_it)).cast("long")

    positions = items.rows.withColumn(
        "at", _explode_range(lit(0), _last_shingle_index(rules))
    )
    uses = positions.groupBy("item", "item_id", *_shingle_columns(rules)).agg(
        F.count("*").alias("uses")
    )
    weights = save(uses.groupBy("hash").agg(weight(F.count("*")).alias("weight")))
    shingles = save(
        join_dimension(uses, weights.sized, ["hash"]),
        extra_bytes=octet_length("shingle"),
    )

    length = F.sum("uses").cast("int")
    sums = array(*[F.sum(votes * col("uses")) for votes in counters.votes(col("hash"))])
    fingerprints = shingles.rows.groupBy("item").agg(
        length.alias("item_length"),
        counters.fingerprint(sums, length).alias("item_fingerprint"),
        F.sum(col("weight") * col("uses")).alias("item_weight"),
    )
    index = _build_block_index(save(fingerprints).rows, rules)
    return _BenchmarkIndex(
        shingles, weights, index, lengths, stride, counters, weight(lit(1))
    )


def _build_block_index(fingerprints: DataFrame, rules: MatchRules) -> MaterializedTable:
    """Each item under every value within `radius // blocks` bits of each of its blocks.

    A fingerprint that is farther than that in every block is beyond the radius.
    """
    variants = [
        {"low": low, "high": high, "flips": sum(1 << bit for bit in bits)}
        for low, high in _block_bounds(rules)
        for count in range(rules.radius // rules.blocks + 1)
        for bits in combinations(range(high - low), count)
    ]
    varied = fingerprints.select(
        "*",
        inline(typed_literal(variants, "array<struct<low int, high int, flips long>>")),
    )
    variant = col("item_fingerprint").bitwiseXOR(expr("shiftleft(flips, low)"))
    key = _block_key(col("item_length"), variant, col("low"), col("high"))
    return save(
        varied.select(key.alias("block"), "item", "item_fingerprint", "item_weight")
    )


def _find_candidate_tiles(
    texts: DataFrame, items: _BenchmarkIndex, rules: MatchRules
) -> MaterializedTable:
    """Per document, the `tiles` in which a window with a shingle of the benchmark starts.

    Tile `t` has the windows that start at one of the `stride` positions from `t * stride` on.
    """
    words = texts.select(
        *DOCUMENT_KEY, extract_casefolded_words(col("text")).alias("words")
    )
    positions = words.withColumn(
        "at", _explode_range(lit(0), _last_shingle_index(rules))
    )
    hashes = positions.select(
        *DOCUMENT_KEY, "at", xxhash64(*_shingle_words(rules)).alias("hash")
    )
    earliest = greatest(col("at") - items.lengths[-1] + 1, lit(0))
    tile = _explode_range(
        *[(start / items.stride).cast("int") for start in (earliest, col("at"))]
    )
    tiles = (
        join_dimension(hashes, items.weights.sized, ["hash"], "left_semi")
        .select(*DOCUMENT_KEY, tile.alias("tile"))
        .distinct()
    )
    listed = tiles.groupBy(*DOCUMENT_KEY).agg(collect_list("tile").alias("tiles"))
    return save(listed, extra_bytes=4 * size("tiles"), tiles=F.sum(size("tiles")))


def _compute_prefix_sums(
    texts: DataFrame,
    tiles: MaterializedTable,
    items: _BenchmarkIndex,
    rules: MatchRules,
) -> MaterializedTable:
    """One row per tile, with its `shingles` and the `sums` of weight, known weight and votes before each."""
    extent = items.stride + items.lengths[-1] - 1
    words = texts.join(tiles.sized, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "tiles", extract_casefolded_words(col("text")).alias("words")
    )
    first = col("tile") * items.stride
    positions = words.withColumn("tile", explode("tiles"))
    positions = positions.withColumn(
        "at",
        _explode_range(first, least(first + extent - 1, _last_shingle_index(rules))),
    )
    shingles = positions.select(*_TILE_KEY, "at", *_shingle_columns(rules)).distinct()
    tasks = compute_num_partitions(
        texts.sparkSession, extent * (tiles.measures["tiles"] or 0), _POSITIONS_PER_TASK
    )
    shingles = join_dimension(
        shingles, items.weights.sized, ["hash"], "left"
    ).repartition(tasks, *_TILE_KEY)

    so_far = (
        Window.partitionBy(*_TILE_KEY)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    terms = [coalesce("weight", items.greatest_weight), coalesce("weight", lit(0))]
    terms += items.counters.votes(col("hash"))
    running = shingles.withColumn(
        "sums", array(*[F.sum(term).over(so_far) for term in terms])
    )
    gathered = running.groupBy(*_TILE_KEY).agg(
        sort_array(collect_list(struct("at", "shingle", "sums"))).alias("all")
    )
    nothing = typed_literal([[0] * len(terms)], "array<array<long>>")
    arrays = {"shingles": col("all.shingle"), "sums": concat(nothing, "all.sums")}
    return save(gathered.withColumns(arrays).drop("all"))


def _generate_candidate_windows(
    tiles: DataFrame, items: _BenchmarkIndex, rules: MatchRules
) -> DataFrame:
    """The windows of each tile that could verify, with their `start`, `length`, `window_weight` and `fingerprint`."""
    starts = tiles.withColumn(
        "start", _explode_range(lit(0), least(size("shingles"), lit(items.stride)) - 1)
    )
    windows = starts.withColumn(
        "length", explode(typed_literal(items.lengths, "array<int>"))
    )
    before = get("sums", col("start"))
    after = get("sums", col("start") + col("length"))
    weight, known = (get(after, term) - get(before, term) for term in range(2))
    promising = windows.filter(known / weight >= rules.similarity)
    # The one-row generator keeps the optimizer from handing a tile's whole sums on to each window's row.
    ends = inline(
        array(
            struct(
                before.alias("before"),
                after.alias("after"),
                weight.alias("window_weight"),
            )
        )
    )
    votes = F.slice(
        zip_with("after", "before", lambda upper, lower: upper - lower),
        3,
        items.counters.width,
    )
    fingerprint = items.counters.fingerprint(votes, col("length"))
    return promising.select(*_TILE_KEY, "start", "length", ends).withColumn(
        "fingerprint", fingerprint
    )


def _join_within_radius(
    windows: DataFrame, items: _BenchmarkIndex, rules: MatchRules
) -> DataFrame:
    """Each window beside every item of its length whose fingerprint is within the radius of its own."""
    length = col("length")
    fingerprint = col("fingerprint")
    keys = [
        _block_key(length, fingerprint, lit(low), lit(high))
        for low, high in _block_bounds(rules)
    ]
    met = join_dimension(
        windows.withColumn("block", explode(array(*keys))), items.index.sized, ["block"]
    )
    near = met.filter(
        bit_count(fingerprint.bitwiseXOR(col("item_fingerprint"))) <= rules.radius
    )
    return near.select(
        *_TILE_KEY, "start", "length", "window_weight", "item", "item_weight"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, items: _BenchmarkIndex, rules: MatchRules
) -> DataFrame:
    """The candidates whose weighted Jaccard `similarity`, taken on the shingles' text, is high enough."""
    own = explode(F.slice("shingles", col("start") + 1, col("length")))
    spelled = join_dimension(candidates, tiles, _TILE_KEY).select(
        *candidates.columns, own.alias("shingle")
    )
    common = join_dimension(spelled, items.shingles.sized, ["item", "shingle"])
    per_shingle = common.groupBy(
        *candidates.columns, "item_id", "hash", "uses", "weight"
    ).count()
    shared = F.sum(least("count", "uses") * col("weight"))
    similarity = shared / (col("window_weight") + col("item_weight") - shared)
    measured = per_shingle.groupBy(*candidates.columns, "item_id").agg(
        similarity.alias("similarity")
    )
    return measured.filter(col("similarity") >= rules.similarity)

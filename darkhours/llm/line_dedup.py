"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Near repeats are found by the partition join of Li et al., "Pass-Join" (VLDB 2012). A line is cut
into one segment more than edits are allowed, so a close line contains one of them intact and
almost in place. Only hashes are shuffled, until the few lines that share a segment are known.
Lines that crowd one segment, as those with a common prefix do, are cut again, more finely.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.edit_distance import (
    banded_distance,
    bigram_sketch,
    may_be_within_distance,
)
from darkhours.llm.support.expressions import let
from darkhours.llm.support.tables import (
    doc_key,
    join_decisions,
    prepare_lookup_table,
    bloom_prefilter,
    workspace,
)
from darkhours.operators.numbering import get_first_per_group, get_top_n_per_group
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

_DOCUMENT_KEY = ("doc_id", "doc_key")
_POSITION_COLUMNS = (*_DOCUMENT_KEY, "line_no")
_LINE_KEY = ["doc_key", "line_no"]

# The characters in a fine segment: few enough to fit between shared passages, yet seldom equal.
_FINE_SEGMENT_WIDTH = 6


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, tile_lines: int = 2000
) -> DataFrame:
    """Rewrite ``text`` without the lines that repeat an earlier one, and count them.

    Lines end at a line feed, and are ordered by ``doc_id`` (null last) and then by position. A line
    goes if an earlier one, kept or not, is equal to it, or if both have ``min_length`` characters
    and are within ``max_edits`` of each other. Blank lines always stay. ``n_lines`` counts the
    other lines, ``n_exact`` the equal repeats and ``n_near`` the near ones. Lines that share a
    segment are compared in tiles of about ``tile_lines``, which changes no result.

    Every row stays, with its other columns; any named like a count is replaced. A null text stays
    null. Rows with the same id and text are one document and get the same result, and different
    texts under one id are ordered by their hash. Very long texts and lines are compared whole, and
    an empty table stays empty. Only built-in functions are used.
    """
    if not 0 <= max_edits <= 30 or min_length <= 2 * max_edits:
        raise InvalidRequest(
            "max_edits must be from 0 to 30, and min_length above twice that"
        )
    with workspace(docs.sparkSession) as keep:
        lines = _explode_lines(docs)
        keys = _segment_keys(F.col("line"), F.col("length"), max_edits)
        keys = F.when(F.col("length") >= min_length, keys).alias("keys")

        digests = [F.xxhash64("line").alias("hash"), F.crc32("line").alias("crc")]
        hashed = lines.select(*_POSITION_COLUMNS, "length", keys, *digests)
        order = [F.col("doc_id").asc_nulls_last(), "doc_key", "line_no"]
        firsts = get_first_per_group(hashed, ["hash", "crc", "length"], order).drop(
            "hash", "crc"
        )
        firsts = materialize(firsts, "distinct-lines")

        places = materialize(_find_candidate_lines(firsts, max_edits), "suspect-places")
        suspects = bloom_prefilter(lines, places, *places.columns).distinct()
        suspects = suspects.join(places.hint("shuffle_hash"), places.columns)
        suspects = suspects.select(
            "*", keys, bigram_sketch(F.col("line")).alias("sketch")
        )
        suspects = materialize(suspects, "suspect-lines")
        near = _find_near_duplicate_lines(suspects, max_edits, min_length, tile_lines)

        marks = firsts.select(
            *_DOCUMENT_KEY, F.col("line_no").alias("first")
        ).unionByName(
            near.withColumnRenamed("line_no", "near"), allowMissingColumns=True
        )
        decisions = marks.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list("first").alias("firsts"),
            F.collect_set("near").alias("nears"),
        )
        return _rebuild_texts(docs, keep(decisions, "line-decisions"))


def find_line_subset_ids(originals: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of those ``docs`` that hold only lines of the original with their id.

    An id that is null, or stands for several texts in either table, has no clear original.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias(
        "lines"
    )

    def only_version(table: DataFrame, name: str) -> DataFrame:
        versions = table.select("doc_id", lines).groupBy("doc_id")
        return versions.agg(
            F.expr(f"IF(min(lines) = max(lines), min(lines), NULL) AS {name}")
        )

    both = only_version(docs, "kept").join(only_version(originals, "given"), "doc_id")
    return both.filter("array_size(array_except(kept, given)) = 0").select("doc_id")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", doc_key(), "text")
    split = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = keyed.select(*_DOCUMENT_KEY, split).filter(~_is_blank(F.col("line")))
    return lines.withColumn("length", F.length("line"))


def _segment_width(length: Column, max_edits: int) -> Column:
    """An even share of the length, rounded down to three binary digits.

    Lines of about one length thus share an index, and most lines need to probe only that one.
    """
    share = F.floor(length / (max_edits + 1))
    step = F.pow(2, F.greatest(F.floor(F.log2(share)) - 2, F.lit(0))).cast("bigint")
    return (share - share % step).cast("int")


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """The substrings that a line probes, hashed. The first ``max_edits + 1`` are its own segments.

    Some segment ``i`` of a close line is intact with at most ``i`` edits before it and at most
    ``max_edits - i`` after it. Segments are laid out from the nearer end of the line, so they can
    shift by no more than their number from that end.
    """
    reaches = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    probes = [
        (n, shift)
        for n, reach in enumerate(reaches)
        for shift in range(-reach, reach + 1)
    ]
    probes.sort(key=lambda probe: abs(probe[1]))

    def key(width: Column, segment: int, shift: int) -> Column:
        from_front = 2 * segment <= max_edits
        start = (
            segment * width
            if from_front
            else length - (max_edits - segment + 1) * width
        )
        return F.xxhash64(
            width, F.lit(segment), F.substring(line, start + (shift + 1), width)
        )

    surpluses = sorted(range(-max_edits, max_edits + 1), key=abs)
    widths = F.array_distinct(
        F.array(*(_segment_width(length + n, max_edits) for n in surpluses))
    )
    keys = F.transform(
        widths, lambda width: F.array(*(key(width, *probe) for probe in probes))
    )
    return F.array_distinct(F.flatten(keys))


def _explode_index_keys(max_edits: int) -> Column:
    return F.explode(F.slice("keys", 1, max_edits + 1)).alias("key")


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The places of the distinct lines that contain a segment of another of about their length.

    Two close lines find each other from both sides, so this misses neither. The index holds counts
    and not lines, so a segment that very many lines share costs no more than any other.
    """
    index = (
        lines.select(_explode_index_keys(max_edits), "length")
        .groupBy("key", "length")
        .count()
    )
    probes = lines.select(
        "doc_key", "line_no", "length", F.posexplode("keys").alias("n", "key")
    )
    surplus = F.abs(F.col("probe.length") - F.col("entry.length"))
    is_itself = (surplus == 0) & (F.col("n") <= max_edits) & (F.col("count") == 1)
    meets = (
        (F.col("probe.key") == F.col("entry.key")) & (surplus <= max_edits) & ~is_itself
    )
    found = probes.alias("probe").join(index.alias("entry"), meets, "left_semi")
    return found.select("doc_key", "line_no").distinct()


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    """The places, possibly repeated, of the lines that have a close earlier line.

    A semi-join stops at a line's first verified partner and emits no pairs. The entries of a
    segment that is still crowded after the finer cut are dealt over tiles, which its probes visit.
    """
    order = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *_POSITION_COLUMNS
    ).alias("place")
    facts = [*_LINE_KEY, order, "line", "length", "sketch"]
    entries = lines.select(*facts, _explode_index_keys(max_edits))
    probes = lines.select(*facts, F.explode("keys").alias("key"))
    crowded = _find_skewed_keys(entries, tile_lines)
    if not crowded.isEmpty():
        width = min(_FINE_SEGMENT_WIDTH, min_length // (max_edits + 1))
        in_crowds = (
            side.join(crowded, "key", "left_semi") for side in (entries, probes)
        )
        entries, probes = (
            side.join(crowded, "key", "left_anti").unionByName(
                finer.join(lines.select(*facts), _LINE_KEY)
            )
            for side, finer in zip(
                (entries, probes), _refine_skewed_keys(*in_crowds, max_edits, width)
            )
        )
        crowded = _find_skewed_keys(entries, tile_lines)

    tile_count = F.coalesce("tiles", F.lit(1))
    entries, probes = (side.join(crowded, "key", "left") for side in (entries, probes))
    entries = entries.withColumn("tile", F.pmod(F.xxhash64("place"), tile_count))
    probes = probes.withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))

    repeats = (
        (F.col("probe.key") == F.col("entry.key"))
        & (F.col("probe.tile") == F.col("entry.tile"))
        & (F.abs(F.col("probe.length") - F.col("entry.length")) <= max_edits)
        & may_be_within_distance(
            F.col("probe.sketch"), F.col("entry.sketch"), max_edits
        )
        & (F.col("entry.place") < F.col("probe.place"))
        & (
            banded_distance(F.col("probe.line"), F.col("entry.line"), max_edits)
            <= max_edits
        )
    )
    found = probes.alias("probe").join(entries.alias("entry"), repeats, "left_semi")
    return found.select(*(f"place.{name}" for name in _POSITION_COLUMNS))


def _find_skewed_keys(entries: DataFrame, tile_lines: int) -> DataFrame:
    """The ``key`` of each segment that needs several ``tiles``."""
    tiles = entries.groupBy("key").agg(F.ceil(F.count("*") / tile_lines).alias("tiles"))
    return prepare_lookup_table(
        materialize(tiles.filter("tiles > 1"), "crowded-segments")
    )


def _refine_skewed_keys(
    entries: DataFrame, probes: DataFrame, max_edits: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """New keys for both sides of crowded segments: the old key together with a fine segment.

    Of any ``max_edits + 1`` segments of a line, a close line keeps one intact and at most that many
    places off. So an entry needs only its rarest ones, which lie outside the shared passages.
    """

    def fine_keys(rows: DataFrame, shifts: Iterable[int]) -> DataFrame:
        padded = F.concat(F.lit("\n" * max_edits), "line")
        starts = (F.substr(padded, F.lit(max_edits + shift + 1)) for shift in shifts)
        cuts = (
            F.regexp_extract_all(text, F.lit(f"(?s).{{{width}}}"), 0) for text in starts
        )
        keys = (
            F.transform(cut, lambda piece, n: F.xxhash64("key", n, piece))
            for cut in cuts
        )
        return rows.select(*_LINE_KEY, "key", F.explode(F.concat(*keys)).alias("fine"))

    own = fine_keys(entries, [0])
    repeated = materialize(
        own.groupBy("fine").count().filter("count > 1"), "repeated-segments"
    )
    rarest_first = [F.asc_nulls_first("count"), "fine"]
    counted = own.join(repeated.hint("shuffle_hash"), "fine", "left")
    chosen = get_top_n_per_group(
        counted, [*_LINE_KEY, "key"], rarest_first, max_edits + 1
    )
    chosen = materialize(chosen.select(*_LINE_KEY, "fine"), "rarest-segments")

    sought = bloom_prefilter(
        fine_keys(probes, range(-max_edits, max_edits + 1)), chosen, "fine"
    )
    sought = join_lookup(sought, chosen.select("fine").distinct(), ["fine"])
    return tuple(
        side.selectExpr(*_LINE_KEY, "fine AS key").distinct()
        for side in (chosen, sought)
    )


def _rebuild_texts(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and its first occurrences that are no near repeats."""
    firsts, nears = (F.coalesce(name, F.array()) for name in ("firsts", "nears"))

    def rebuild(lines: Column) -> Column:
        def with_blanks(blanks: Column) -> Column:
            kept = F.sort_array(F.concat(blanks, F.array_except(firsts, nears)))
            n_lines = F.coalesce(F.array_size(lines) - F.array_size(blanks), F.lit(0))
            return (
                F.col("row")
                .withField(
                    "text", F.array_join(F.transform(kept, lambda n: lines[n]), "\n")
                )
                .withField("n_lines", n_lines.cast("bigint"))
                .withField("n_exact", (n_lines - F.size(firsts)).cast("bigint"))
                .withField("n_near", F.size(nears).cast("bigint"))
            )

        numbers = F.transform(lines, lambda line, n: F.when(_is_blank(line), n))
        return let(F.filter(numbers, lambda n: n.isNotNull()), with_blanks)

    decided = join_decisions(docs, decisions.hint("shuffle_hash"), "left")
    return decided.select(F.inline(F.array(let(F.split("row.text", "\n"), rebuild))))

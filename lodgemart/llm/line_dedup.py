"""Remove lines that duplicate an earlier line in the corpus, exactly or within one word edit.

Near-duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). Each
line is expanded into hashed variants, one per deleted word. Two lines differ by a substitution if
they share a variant at the same position, and by an insertion if one is a variant of the other.
All lines that share such a join key match each other, so each is compared only with the earliest,
and the cost stays linear no matter how many lines share a template.

Lines are shuffled as hashes. The text is rescanned twice: once to fetch the few near-duplicate
candidates, and once to join each document to its retained line numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lodgemart.llm.arrays import between, bind, prefix_scan
from lodgemart.llm.rows import DOCUMENT_KEY, document_key, unpack_rows, join_findings
from lodgemart.llm.text import has_word, null_to_empty, words
from lodgemart.operators.joins import lookup_join, selective_join
from lodgemart.sources.scratch import stage_to_parquet


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``, keeping all rows.

    Lines are split on ``\\n`` and compared as word sequences, ignoring whitespace but not case.
    A line is removed if it equals any earlier line, retained or not, or if both have at least
    ``min_words`` words and are within ``max_edits`` (0 or 1) word insertions, deletions or
    substitutions. Lines are ordered by ``doc_id`` (nulls first), then by position in the text.

    Blank lines are kept but not counted, and null and empty texts are unchanged. Different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Other columns are preserved unless an output column has the
    same name.
    """
    cleaned = _deduplicate_packed_rows(docs, max_edits, min_words)
    return unpack_rows(
        cleaned, **{name: col(name) for name in ("text", "n_lines", "n_removed")}
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that lose all their lines."""
    all_removed = (size("kept") == 0) & has_word("row.text")
    return unpack_rows(
        _deduplicate_packed_rows(docs, max_edits, min_words).filter(~all_removed),
        text=col("text"),
    )


def within_one_edit(left: Column, right: Column) -> Column:
    """Return whether two arrays differ by at most one insertion, deletion or substitution."""

    def suffixes_match(mismatch_index: Column) -> Column:
        def get_suffix(values: Column, offset: int) -> Column:
            return between(values, mismatch_index + offset, size(values))

        return when(mismatch_index < 0, True).otherwise(
            (get_suffix(left, 1) == get_suffix(right, 1))
            | (get_suffix(left, 1) == get_suffix(right, 0))
            | (get_suffix(left, 0) == get_suffix(right, 1))
        )

    element_matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return bind(array_position(element_matches, False).cast("int") - 1, suffixes_match)


def _deduplicate_packed_rows(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each packed ``row`` with its ``kept`` line numbers, deduplicated ``text`` and counts."""
    if max_edits not in (0, 1) or min_words < 2:
        raise ValueError("max_edits must be 0 or 1, and min_words at least 2.")
    first_occurrences = stage_to_parquet(
        _first_occurrences(docs, min_words), "first-lines"
    )
    near_duplicates = first_occurrences.limit(0)
    if max_edits:
        candidates = selective_join(
            _explode_lines(docs),
            _find_near_duplicate_candidates(first_occurrences),
            ["place"],
        )
        near_duplicates = _find_near_duplicates(
            stage_to_parquet(candidates.distinct(), "candidate-lines")
        )

    lines = split(null_to_empty("row.text"), "\n")
    joined = join_findings(
        docs, _retained_line_numbers(first_occurrences, near_duplicates), rare=False
    ).select(
        "row",
        lines.alias("lines"),
        coalesce("numbers", array().cast("array<int>")).alias("kept"),
    )
    blank_line_numbers = transform(
        "lines", lambda line, number: when(~has_word(line), number)
    )
    output_line_numbers = sort_array(concat("kept", "blank"))
    text = array_join(
        transform(output_line_numbers, lambda number: get("lines", number)), "\n"
    )
    n_lines = (size("lines") - size("blank")).cast("bigint")
    return joined.withColumn("blank", array_compact(blank_line_numbers)).select(
        "row",
        "kept",
        when(col("row.text").isNotNull(), text).alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size("kept")).alias("n_removed"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line``, with ``place`` as its corpus-wide sort key."""
    lines = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    return lines.select(struct(*DOCUMENT_KEY, "number").alias("place"), "line")


def _retained_line_numbers(
    first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return each document's line ``numbers`` in ``first_occurrences`` but not ``near_duplicates``."""
    removed = near_duplicates.select("place.*").withColumnRenamed("number", "removed")
    return (
        first_occurrences.select("place.*")
        .unionByName(removed, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            array_except(collect_list("number"), collect_set("removed")).alias(
                "numbers"
            )
        )
    )


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    return selective_join(df, df.groupBy(key).count().filter(col("count") > 1), [key])


def _first_occurrences(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the earliest ``place`` of each distinct line, and the hashes of its ``halves``.

    Lines are identified by a 128-bit hash to avoid shuffling text. A near-duplicate may be one
    word shorter, so the halves are also computed for that length.
    """
    n_words = size("words")
    half_hashes = [
        xxhash64(lit(side), F.slice("words", start, half_length))
        for half_length in (shiftright(n_words, 1), shiftright(n_words - 1, 1))
        for side, start in (("head", lit(1)), ("tail", n_words - half_length + 1))
    ]
    return (
        _explode_lines(docs)
        .filter(has_word("line"))
        .select("place", words("line").alias("words"))
        .select(
            "place",
            xxhash64("words").alias("high"),
            xxhash64(lit(1), "words").alias("low"),
            when(n_words >= min_words, array_distinct(array(*half_hashes))).alias(
                "halves"
            ),
        )
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"), first("halves").alias("halves"))
        .select("place", "halves")
    )


def _find_near_duplicate_candidates(first_occurrences: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that may have a near-duplicate.

    A single edit leaves either the first or the last half of a line intact. A line that shares
    neither half with another line has no near-duplicate, so its variants need not be generated.
    """
    half_hashes = first_occurrences.select("place", explode("halves").alias("half"))
    return _keep_duplicate_keys(half_hashes, "half").select("place").distinct()


def _deletion_variant_hashes(line: Column) -> Column:
    """Return the hash of a line's words, followed by the hash of each single-word deletion.

    A sequence hashes to the XOR of its (word, position) hashes. Deleting a word shifts later words
    left by one, so all variant hashes come from two prefix XORs without materializing the variants.
    """

    def compute_prefix_xor(line_words: Column, shift: int) -> Column:
        hashes = transform(
            line_words, lambda word, index: xxhash64(word, index - shift)
        )
        return prefix_scan(hashes, lambda acc, x: acc.bitwiseXOR(x))

    def hash_variants(prefix_xors: Column) -> Column:
        def hash_without_word(shifted_xor: Column, index: Column) -> Column:
            preceding_xor = coalesce(get(prefix_xors["still"], index - 1), lit(0))
            return preceding_xor.bitwiseXOR(
                element_at(prefix_xors["moved"], -1)
            ).bitwiseXOR(shifted_xor)

        return concat(
            F.slice(prefix_xors["still"], -1, 1),
            transform(prefix_xors["moved"], hash_without_word),
        )

    def build_prefix_xor_pair(tokens: Column) -> Column:
        return struct(
            compute_prefix_xor(tokens, 0).alias("still"),
            compute_prefix_xor(tokens, 1).alias("moved"),
        )

    return bind(bind(words(line), build_prefix_xor_pair), hash_variants)


def _find_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the ``place`` of each line one edit away from an earlier line. Rows may repeat."""
    join_keys = posexplode(_deletion_variant_hashes(col("line"))).alias(
        "left_out", "variant"
    )
    variants = stage_to_parquet(candidates.select("place", join_keys), "line-variants")
    variants = stage_to_parquet(
        _keep_duplicate_keys(variants, "variant"), "shared-variants"
    )
    full_lines = variants.filter(col("left_out") == 0).select(
        "variant", col("place").alias("other")
    )
    deletion_variants = variants.filter(col("left_out") > 0)
    earliest_per_variant = (
        deletion_variants.groupBy("variant", "left_out")
        .agg(F.min("place").alias("other"), count("*").alias("lines"))
        .filter(col("lines") > 1)
        .drop("lines")
    )
    substitutions = lookup_join(
        deletion_variants, earliest_per_variant, ["variant", "left_out"]
    )
    insertions = lookup_join(deletion_variants, full_lines, ["variant"])
    pair_columns = greatest("place", "other").alias("place"), least(
        "place", "other"
    ).alias("earlier")
    matches = substitutions.unionByName(insertions).filter(col("place") != col("other"))
    # A line may be a variant of arbitrarily many longer lines, so keep only the earliest match.
    pairs = matches.select("variant", *pair_columns).groupBy("place", "variant")
    pairs = stage_to_parquet(
        pairs.agg(F.min("earlier").alias("earlier")).drop("variant"), "line-pairs"
    )
    return (
        lookup_join(pairs, candidates.toDF("earlier", "earlier_line"), ["earlier"])
        .join(candidates, "place")
        .select(
            "place", words("line").alias("one"), words("earlier_line").alias("other")
        )
        .filter(within_one_edit(col("one"), col("other")))
        .select("place")
    )

"""PII detection by bootstrapping from high-confidence seeds (after Agichtein and Gravano, 2000).

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Any other token
that looks like an identifier is a candidate. The words around each mention form its context
patterns, and patterns and values form a bipartite graph. Each iteration scores a pattern by the
confidence that its values are PII, and a value by its best pattern. Candidates that match a trusted
pattern are also reported, so "call me on" finds numbers in formats that no regex covers. Common
phrases such as "of the" appear next to seeds by chance and are filtered out by corpus frequency.

Only Spark SQL functions are used. Training shuffles only mentions, their contexts and their counts.
Texts selected in the output are shuffled at most once, for the join with their spans.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    explode,
    forall,
    inline,
    lead,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lapwise.llm.corpus import (
    BLOOM_FILTER_WORDS,
    Materializer,
    row_key,
    text_or_empty,
    working_tables,
)
from lapwise.operators.joins import join_group
from lapwise.storage import materialize

# Matches start only at the beginning of a character run, and quantifiers are possessive, so very
# long runs cause neither quadratic backtracking nor a stack overflow.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = [*SEED_REGEXES, DISCOVERED_KIND]

# A token containing a digit, `@` or `_`, plus any trailing digit groups.
_CANDIDATE_REGEX = (
    r"(?<![\p{L}0-9._@/+-])(?=[\p{L}./+-]*+[0-9@_])[\p{L}0-9._@/+-]*[\p{L}0-9]"
    r"(?:(?<=[0-9])\)?[\x20-][0-9]{2,4}(?![0-9]))*+"
)
_TWO_WORDS_REGEX = r"\p{L}++(?:\P{L}++\p{L}++)?"

MIN_CONFIDENCE = 0.6
MIN_SUPPORT = 3
MIN_HIT_RATE = 0.05
ITERATIONS = 3
# A discovered value scores lower than the pattern that found it, which limits semantic drift.
_DAMPING = 0.9


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(
            kind == "card", when(length(digits).between(12, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(value.isNotNull())
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return all valid regex matches with their offsets and the two words `before` and `after`."""
    matches_by_kind = [
        struct(
            lit(kind).alias("kind"),
            split("text", regex).alias("gap"),
            regexp_extract_all("text", lit(regex), 0).alias("value"),
        )
        for kind, regex in {**SEED_REGEXES, DISCOVERED_KIND: _CANDIDATE_REGEX}.items()
    ]
    matches = (
        docs.select(row_key().alias("row"), text_or_empty().alias("text"))
        .where(col("text").rlike("[0-9@_]"))
        .select("row", inline(array(*matches_by_kind)))
        .where(size("value") > 0)
        .select(
            "row",
            "kind",
            posexplode(arrays_zip("gap", "value")).alias("number", "piece"),
        )
        .select(
            "row",
            "kind",
            "number",
            "piece.value",
            (length("piece.gap") + length("piece.value")).alias("length"),
            regexp_extract("piece.gap", _TWO_WORDS_REGEX, 0).alias("opening"),
            reverse(regexp_extract(reverse("piece.gap"), _TWO_WORDS_REGEX, 0)).alias(
                "before"
            ),
        )
        .distinct()
        .repartition("row")
    )
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    return (
        matches.withColumn("end", F.sum("length").over(match_window))
        .withColumn("after", lead("opening").over(match_window))
        .withColumn("start", col("end") - length("value"))
        .where(_is_valid(col("kind"), col("value")))
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one or two words before a value, one or two after, and one each side."""
    far_left, left = (try_element_at(before, lit(index)) for index in (-2, -1))
    right, far_right = (try_element_at(after, lit(index)) for index in (1, 2))
    space = lit(" ")
    templates = [
        (left, lit(" _")),
        (far_left, space, left, lit(" _")),
        (lit("_ "), right),
        (lit("_ "), right, space, far_right),
        (left, lit(" _ "), right),
    ]
    return array_compact(array(*(concat(*template) for template in templates)))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the seeds and the candidates that overlap no seed, each with its `patterns`."""
    is_seed = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("row")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (
        (max_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    context_words = {side: _words(col(side)) for side in ("before", "after")}
    return (
        _find_matches(docs)
        .withColumns(
            {"overlaps": overlaps_seed, "value": lower("value"), **context_words}
        )
        .where(is_seed | ~col("overlaps"))
        .withColumn("patterns", _context_patterns(col("before"), col("after")))
        .select("row", "kind", "start", "end", "value", "patterns")
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the corpus `occurrences` of each `cue`, a unigram or bigram.

    Letters inside a value do not count as words. Cues are hashed into a fixed number of slots to
    bound the broadcast size, so hash collisions add a few other n-grams to the result. Only n-grams
    in an occupied slot are counted, with map-side aggregation before the shuffle.
    """
    word, words = col("word"), col("words")
    next_words = F.slice(words, 2, size(words)).alias("following")
    ngrams = (
        docs.select(
            _words(regexp_replace(text_or_empty(), _CANDIDATE_REGEX, " ")).alias(
                "words"
            )
        )
        .select(inline(arrays_zip(words, next_words)).alias("word", "next"))
        .select(stack(lit(2), word, concat(word, lit(" "), "next")).alias("cue"))
    )
    slot = pmod(xxhash64("cue"), lit(BLOOM_FILTER_WORDS))
    cue_slots = broadcast(cues.select(slot.alias("slot")).distinct())
    matched_ngrams = ngrams.join(cue_slots, slot == col("slot"), "left_semi")
    return matched_ngrams.groupBy("cue").agg(count("*").alias("occurrences"))


def _build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    min_support: int,
    min_hit_rate: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return the distinct (`pattern`, `value`) edges for patterns that could discover new values.

    Such a pattern matches at least one candidate and `min_support` mentions, and has a mention next
    to at least `min_hit_rate` of the occurrences of its words.
    """
    hits = col("hits")
    edges = mentions.withColumn("pattern", explode("patterns"))
    patterns = materialize_temp(
        edges.groupBy("pattern")
        .agg(
            count("*").alias("hits"),
            bool_or(col("kind") == DISCOVERED_KIND).alias("open"),
        )
        .where(col("open") & (hits >= min_support))
        .withColumn("cue", trim(regexp_replace("pattern", " ?_ ?", " ")))
    )
    pattern_counts = patterns.join(
        _count_cue_occurrences(docs, patterns), "cue", "left"
    )
    informative_patterns = pattern_counts.where(
        hits >= min_hit_rate * zeroifnull("occurrences")
    )
    return materialize_temp(
        edges.select("pattern", "value")
        .distinct()
        .join(informative_patterns, "pattern", "left_semi")
    )


def _find_trusted_patterns(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
    iterations: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Iteratively score the pattern-value graph and return the trusted patterns.

    Values are distinct, so duplicate texts add no evidence. A pattern's confidence is the mean
    belief in its values, smoothed with one extra non-PII value. Beliefs are decimals, so their sums
    do not depend on row order.
    """
    seed_beliefs = seeds.withColumn("belief", lit(1.0))
    evidence = seed_beliefs
    max_belief = F.max("belief").cast("decimal(7,6)").alias("belief")
    for _ in range(iterations):
        beliefs = evidence.groupBy("value").agg(max_belief)
        pattern_scores = (
            join_group(edges, beliefs, ["value"], "left")
            .groupBy("pattern")
            .agg(
                (F.sum("belief") / (count("*") + 1)).cast("double").alias("confidence"),
                count("belief").alias("support"),
            )
        )
        is_trusted = (col("confidence") >= min_confidence) & (
            col("support") >= min_support
        )
        trusted_patterns = materialize_temp(pattern_scores.where(is_trusted))
        damped_belief = (col("confidence") * _DAMPING).alias("belief")
        evidence = seed_beliefs.unionByName(
            edges.join(trusted_patterns, "pattern").select("value", damped_belief)
        )
    return trusted_patterns


def with_pii_spans(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
    iterations: int = ITERATIONS,
    min_hit_rate: float = MIN_HIT_RATE,
) -> DataFrame:
    """Add `spans` (`kind`, `start`, `end`, `confidence`), sorted by start, then `PII_KINDS` order.

    Offsets are in code points, end exclusive. The seeds of each kind are its leftmost
    non-overlapping matches, excluding those that fail validation; seeds of different kinds may
    overlap. `known_values` (`value`) supplies additional seeds, such as account numbers known to be
    PII. A pattern is trusted if it reaches `min_confidence` and has `min_support` distinct values
    that are seeds or were discovered in an earlier iteration. In addition, at least `min_hit_rate`
    of the corpus occurrences of its words must have a seed or candidate at the placeholder.

    Texts, values and context words are never truncated. A null or empty text has no spans, and
    empty input returns no rows. Rows with null or duplicate ids get the spans of their own text;
    duplicate rows add to the word counts but produce no extra mentions. Other columns pass
    through, except that an existing `spans` column is replaced.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    span_key = ["row", "kind", "start", "end"]
    with working_tables(docs.sparkSession, "bootstrap") as materialize_temp:
        mentions = materialize_temp(_extract_mentions(docs))
        seeds = mentions.where(col("kind") != DISCOVERED_KIND)
        candidates = mentions.where(col("kind") == DISCOVERED_KIND)
        if known_values is not None:
            normalized_values = known_values.select(lower("value").alias("value"))
            seeds = seeds.unionByName(
                candidates.join(normalized_values, "value", "left_semi")
            )
        edges = _build_pattern_graph(
            docs, mentions, min_support, min_hit_rate, materialize_temp
        )
        trusted_patterns = _find_trusted_patterns(
            edges,
            seeds.select("value"),
            min_confidence,
            min_support,
            iterations,
            materialize_temp,
        )
        candidate_patterns = candidates.withColumn("pattern", explode("patterns"))
        discovered = candidate_patterns.join(trusted_patterns, "pattern")
        rank = array_position(lit(PII_KINDS), col("kind")).alias("rank")
        span = struct("kind", "start", "end", "confidence").alias("span")
        spans_by_row = (
            seeds.select(*span_key, lit(1.0).alias("confidence"))
            .unionByName(discovered.select(*span_key, "confidence"))
            .repartition("row")
            .groupBy(*span_key)
            .agg(F.max("confidence").alias("confidence"))
            .groupBy("row")
            .agg(
                sort_array(collect_list(struct("start", rank, span)))["span"].alias(
                    "spans"
                )
            )
        )
        spans_by_row = materialize(spans_by_row, "personal-data")
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    doc_with_spans = col("doc").withField("spans", coalesce("spans", array()))
    return (
        keyed_docs.join(spans_by_row, "row", "left")
        .select(doc_with_spans.alias("doc"))
        .select("doc.*")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder such as `[EMAIL]`, merging overlapping spans.

    `spans` must be sorted by start. A null text stays null. The text is sliced as UTF-32, which
    allows constant-time indexing and avoids quadratic time on long texts with many spans.
    """
    # A span overlaps none of the previous n spans iff the n smallest ends are all <= its start.
    previous_ends = array_prepend(sort_array(spans["end"]), 0)

    def replace_spans(utf32_text: Column) -> Column:
        def render_segment(span: Column, previous_end: Column) -> Column:
            start = 4 * previous_end
            end = coalesce(4 * span["start"], length(utf32_text))
            gap_bytes = concat(
                lit(codecs.BOM_UTF32_BE), substring(utf32_text, start + 1, end - start)
            )
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                start <= end, concat_ws("", decode(gap_bytes, "UTF-32"), placeholder)
            )

        return array_join(zip_with(spans, previous_ends, render_segment), "")

    # Bind the text as a lambda argument so that it is encoded once rather than once per span.
    redacted = transform(array(encode(text, "UTF-32")), replace_spans)[0]
    return when(text.isNotNull() & (size(spans) > 0), redacted).otherwise(text)

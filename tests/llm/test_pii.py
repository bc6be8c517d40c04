"""Tests for PII detection: seed spans against reference regexes, bootstrapping and redaction.

All addresses, numbers and keys in these tests are synthetic.
"""

import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, repeat, sequence, struct, transform

from lapwise.llm import pii, queries
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    documents,
    odd_documents,
    read_sample_rows,
    sha256,
)
from tests.support import make_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_discovered_values(spark, texts, **options):
    rows = pii.with_pii_spans(
        documents(spark, list(enumerate(texts))), **options
    ).collect()
    return {
        r.text[s.start : s.end]
        for r in rows
        for s in r.spans
        if s.kind == pii.DISCOVERED_KIND
    }


def test_seed_spans_match_reference_regexes_on_random_texts(spark):
    fragments = "a@b.c|_x|@|.|-| |+|+1 (555) |(|🏁é|\n|1.2.3.4|0007|256|4111 1111 1111 1111|010-0199|55"
    rng = random.Random(5)
    rows = [
        (n % 390, "".join(rng.choices(fragments.split("|"), k=14))) for n in range(400)
    ]
    rows += [*rows[:30], (None, rows[0][1]), *odd_documents()[:-1]]
    result_df = pii.with_pii_spans(documents(spark, rows))
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]

    actual = Counter()
    for row in result_df.collect():
        seed_spans = tuple(
            span[:3] for span in row.spans if span.kind != pii.DISCOVERED_KIND
        )
        actual[row.doc_id, seed_spans] += 1
        discovered_spans = (
            span for span in row.spans if span.kind == pii.DISCOVERED_KIND
        )
        assert not any(
            s.start < end and start < s.end
            for s in discovered_spans
            for _, start, end in seed_spans
        )
    assert actual == Counter(
        (doc_id, reference_seed_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, seed_spans in actual for kind, _, _ in seed_spans} == set(
        REFERENCE_RULES
    )


def test_long_runs_do_not_overflow_stack_or_take_quadratic_time(spark):
    text = " | ".join(
        ["1" * 200_000, "1 " * 100_000, "a" * 200_000, "a@b" + ".c" * 100_000]
    )
    (row,) = pii.with_pii_spans(documents(spark, [(1, text)])).collect()
    assert row.spans == [("email", text.index("a@b"), len(text), 1.0)]


def test_sample_corpus_matches_reference(spark, medium_data):
    expected = Counter()
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        seed_spans = reference_seed_spans(text)
        counts = (
            sum(span_kind == kind for span_kind, _, _ in seed_spans)
            for kind in REFERENCE_RULES
        )
        expected[
            doc_id, *counts, sha256(",".join(":".join(map(str, s)) for s in seed_spans))
        ] += 1
    result_df = queries.personal_data(spark, medium_data)
    assert to_multiset(result_df.drop("spans", "n_identifier")) == expected


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [f"Call me on +1 202 555 01{n:02}" for n in range(60)]
    texts += [f"call me on {number}" for number in local_numbers]
    texts += [f"Pager: {number}" for number in [*local_numbers, "P_77/12"]]
    texts += ["Version +1 202 555 0100"] * 50 + [
        f"Version 10.4-rc{n}" for n in range(3)
    ]
    assert collect_discovered_values(spark, texts, iterations=1) == {*local_numbers}
    assert collect_discovered_values(spark, texts) == {*local_numbers, "P_77/12"}


def test_supports_values_and_cue_words_of_any_length(spark):
    cue = "Zugangs" * 12 + "kennung" + "." * 60
    values = {"k9" * 150, "48213", "7"}
    texts = [
        f"{cue} {value}" for value in [*values, *(f"u{n}@a.example" for n in range(12))]
    ]
    assert collect_discovered_values(spark, [*texts, f"X{cue[1:]} 1234567"]) == values


def test_confidences_match_reference_graph_propagation(spark):
    rng = random.Random(4)
    seeds = [f"u{n}@a.example" for n in range(60)]
    candidates = [f"id{n}" for n in range(25)]
    graph = {
        cue: {
            *rng.sample(seeds, rng.randrange(15)),
            *rng.sample(candidates, rng.randint(1, 9)),
        }
        for cue in string.ascii_lowercase
    }
    value_scores = dict.fromkeys(seeds, 1.0)
    for _ in range(pii.ITERATIONS):
        max_confidence, expected = Counter(), {}
        for cue, values in graph.items():
            known_scores = [
                value_scores[value] for value in values if value in value_scores
            ]
            if (
                len(known_scores) >= 3
                and (confidence := sum(known_scores) / (len(values) + 1)) >= 0.61
            ):
                max_confidence |= Counter(
                    dict.fromkeys(values.difference(seeds), confidence)
                )
                expected |= {
                    f"{cue} {value}": confidence for value in values.difference(seeds)
                }
        value_scores = dict.fromkeys(seeds, 1.0) | {
            value: 0.9 * max_confidence[value] for value in max_confidence
        }

    rows = list(enumerate(f"{cue} {value}" for cue in graph for value in graph[cue]))
    result_rows = pii.with_pii_spans(
        documents(spark, rows), min_confidence=0.61
    ).collect()
    actual = {
        r.text: s.confidence
        for r in result_rows
        for s in r.spans
        if s.kind == pii.DISCOVERED_KIND
    }
    assert expected and actual == pytest.approx(expected, abs=1e-5)


def generate_texts_with_pii(base_texts):
    """Insert seed and non-seed values into each text, both after cues and at random positions.

    Return the texts and the set of non-seed values that follow a cue.
    """
    rng = random.Random(8)
    texts = []
    injected_values = set()
    for n, text in enumerate(base_texts):
        words = text.split(" ")
        cue = rng.choice(["reach me at", "Kundennummer:", "mon identifiant est"])
        value = (
            f"u{n}@a.example"
            if n % 5
            else rng.choice([f"KX-{n:05}", f"@u_{n}", f"7{n:04}"])
        )
        noise_value = f"v{n}@b.example" if n % 7 else f"lot-{n}"
        for phrase in (f"{cue} {value} ;", f"{noise_value} ;"):
            words.insert(rng.randrange(len(words) + 1), phrase)
        texts.append(" ".join(words))
        injected_values |= set() if n % 5 else {value}
    return texts, injected_values


def test_discovers_injected_values_and_ignores_values_after_common_words(
    spark, medium_data
):
    base_texts = [
        text or "" for (text,) in read_sample_rows(medium_data, "documents", "text")
    ]
    texts, injected_values = generate_texts_with_pii(base_texts)
    discovered = collect_discovered_values(spark, texts)
    unfiltered = collect_discovered_values(spark, texts, min_hit_rate=0)
    assert len(discovered & injected_values) >= 0.95 * max(
        len(injected_values), len(discovered)
    )
    assert len(unfiltered - injected_values) > 5 * len(discovered - injected_values)


def test_cue_counts_cover_all_rows_and_full_text(spark):
    rows = [*odd_documents(), (20, "One one@two.example, two!")]
    cues = ["one", "one two", "la la", "w", "é é", "two one", "absent"]
    ngram_counts = Counter()
    for _, text in rows:
        word_tokens = (
            token for token in (text or "").split() if not re.search("[0-9@]", token)
        )
        words = re.findall(r"[^\W\d_]+", " ".join(word_tokens).lower())
        ngram_counts.update([*words, *map(" ".join, pairwise(words))])
    cues_df = make_df(spark, "cue string", [(cue,) for cue in cues])
    cue_counts = dict(
        pii._count_cue_occurrences(documents(spark, rows), cues_df).collect()
    )
    assert [cue_counts.get(cue, 0) for cue in cues] == [
        ngram_counts[cue] for cue in cues
    ]


def test_known_values_are_used_as_seeds(spark):
    texts = [f"member no. KX-{n:05} paid" for n in range(7)] + ["part AB-12345 shipped"]
    known_df = make_df(
        spark, "value string", [(f"kx-{n:05}",) for n in range(6)] + [(None,)]
    )
    assert collect_discovered_values(spark, texts, known_values=known_df) == {
        f"KX-{n:05}" for n in range(7)
    }


def test_redaction_merges_overlapping_spans(spark):
    rows = [(1, "🏁 a@10.0.0.1.example, 10.0.0.2!"), (2, "nothing"), (3, None)]
    spans_df = pii.with_pii_spans(documents(spark, rows), iterations=1)
    assert to_multiset(
        spans_df.select("doc_id", pii.redact_spans(col("text"), col("spans")))
    ) == Counter([(1, "🏁 [EMAIL], [IP]!"), *rows[1:]])


def test_redaction_matches_reference_for_nested_adjacent_and_edge_case_spans(spark):
    rng = random.Random(3)
    rows = []
    expected = Counter()
    for _ in range(200):
        text = "".join(rng.choices("a é🏁\ufeff\ufffe\x00", k=20))
        starts = sorted(rng.choices(range(20), k=rng.randrange(6)))
        spans = [
            (f"k{n}", pos, min(pos + rng.randint(1, 7), 20))
            for n, pos in enumerate(starts)
        ]
        redacted, max_end = "", 0
        for kind, start, end in spans:
            redacted += (
                f"{text[max_end:start]}[{kind.upper()}]" if start >= max_end else ""
            )
            max_end = max(max_end, end)
        rows.append((text, spans))
        expected[(redacted + text[max_end:],)] += 1
    spans_df = make_df(
        spark, "text string, spans array<struct<kind:string,start:long,end:long>>", rows
    )
    assert (
        to_multiset(spans_df.select(pii.redact_spans(col("text"), col("spans"))))
        == expected
    )


def test_redaction_handles_long_text_with_many_spans(spark):
    def make_span(start):
        return struct(
            lit("email").alias("kind"), start.alias("start"), (start + 5).alias("end")
        )

    spans = transform(sequence(lit(2), col("id") * 8, lit(8)), make_span)
    repeat_count_df = spark.range(200_000, 200_001)
    (text,) = repeat_count_df.select(
        pii.redact_spans(repeat(lit("é a@b.c "), "id"), spans)
    ).first()
    assert text == "é [EMAIL] " * 200_000

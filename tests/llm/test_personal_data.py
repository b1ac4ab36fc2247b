"""Test base PII spans against reference regexes, and pattern discovery from synthetic contexts.

All addresses and numbers in this module are fictitious.
"""

import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillsight.llm.personal_data import masked_text, with_personal_data


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_spans(row, is_base):
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.is_base == is_base
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@..- +(_a😀\n",
        "a@b.c",
        "1.",
        "0255.",
        "256",
        "4111 1111 1111 1111",
        "+44 20 7946",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "x@y.z and " * 700,
    ]
    rows = with_personal_data(documents(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert get_spans(row, is_base=True) == base_spans(row.text), row.text
        for _, start, end in get_spans(row, is_base=False):
            assert sum(span.start < end and start < span.end for span in row.spans) == 1


def test_bootstrapping_discovers_new_formats_and_patterns(spark, no_broadcasts):
    phones = [f"555-010-{n:04}" for n in range(7)]
    texts = [
        f"{prose(n, 3)} ring me +1 202 555 01{n:02} {prose(-n, 3)}"
        for n in range(1, 60)
    ]
    texts += [f"ring me {number}" for number in phones] + [
        f"fax {number}" for number in phones
    ]
    texts += ["fax (555) 0199", "order 555-020-0000 shipped", prose(0, 40)]
    df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, texts[-3])] * 2)
    )
    masked_df = with_personal_data(df).withColumn("masked", masked_text())
    assert masked_df.columns == [*df.columns, "spans", "masked"]
    rows = {row.text: row for row in masked_df.collect()}
    assert get_spans(rows["ring me 555-010-0003"], is_base=False) == [("phone", 8, 20)]
    assert [rows[text].masked for text in texts[-3:]] == ["fax **********", *texts[-2:]]
    assert (
        rows[texts[-3]].spans[0].confidence
        < rows["ring me 555-010-0003"].spans[0].confidence
    )


def test_learns_new_pii_type_from_seeds(spark):
    df = documents(spark, [(n, f"member ZX{n:05} paid") for n in range(7)])
    seeds_df = spark.createDataFrame(
        [("member", f"ZX{n:05}") for n in range(6)], ["kind", "value"]
    )
    rows = with_personal_data(df, seeds_df).collect()
    assert [get_spans(row, is_base=False) for row in rows] == [[("member", 7, 14)]] * 7


def test_long_character_runs_do_not_cause_stack_overflow(spark):
    runs = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + " @", "a." * 200_000 + " _"]
    rows = with_personal_data(
        documents(spark, [(1, f"{run}\nx@y.z") for run in runs])
    ).collect()
    for row in rows:
        assert get_spans(row, is_base=True) == [
            ("email", len(row.text) - 5, len(row.text))
        ]


def test_handles_empty_input(spark):
    assert with_personal_data(documents(spark, [])).collect() == []

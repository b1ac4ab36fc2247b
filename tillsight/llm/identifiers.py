"""Locating identifiers in text, with built-in functions only.

The expressions never give back what they matched and start only where a match can be leftmost, so
a megabyte of digits takes linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.plans.evaluation import evaluate_once, let

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# What could be an identifier of any kind: a number in groups, or a token with a digit, @ or _.
GROUPED_NUMBER = r"\(?[0-9]++(?:[\x20().-]{1,2}[0-9]++(?![\w@]))++"
MARKED_TOKEN = r"(?=[A-Za-z.%+-]*+[0-9@_])[\w@]++(?:[.%+-]++[\w@]++)*+"
CANDIDATE = rf"(?<![\p{{L}}\w@.%+-])(?:{GROUPED_NUMBER}|{MARKED_TOKEN})"
MIN_CANDIDATE_CHARS = 5

CONTEXT_CHARS = 48
SUM_BLOCK = 128


def _is_ip_address(value: Column) -> Column:
    at_most_255 = r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(at_most_255))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    return _n_digits(value).between(13, 19) & (_sum(terms) % 10 == 0)


def _is_phone(value: Column) -> Column:
    return _n_digits(value).between(9, 15)


# For each kind: what a text must hold for a search to be worth it, its form, and its check.
IDENTIFIER_RULES: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", EMAIL, F.isnotnull),
    "ip": (r"[0-9]\.[0-9]", IP, _is_ip_address),
    "card": ("[0-9]", CARD, _is_card),
    "phone": (r"\+[0-9]", PHONE, _is_phone),
}
KINDS = list(IDENTIFIER_RULES)


def mentions(texts: DataFrame) -> DataFrame:
    """A row for each identifier in a `text`, with the text's `doc_key`.

    A row has the `start`, `end`, `kind` and `value`, and the text just `before` and `after` it.
    Well-formed identifiers are the leftmost, non-overlapping matches of each kind that pass its
    check. Other candidates have a null kind, and are left out where they overlap a well-formed one.
    """
    text = F.col("text")
    well_formed = [
        F.when(
            text.rlike(sign), _find_valid_matches(text, kind, form, check)
        ).otherwise(F.array())
        for kind, (sign, form, check) in IDENTIFIER_RULES.items()
    ]
    candidates = _find_valid_matches(
        text, None, CANDIDATE, lambda v: F.length(v) >= MIN_CANDIDATE_CHARS
    )
    both = F.struct(
        F.concat(*well_formed).alias("base"), candidates.alias("candidates")
    )
    found = texts.filter(text.rlike("[0-9@_]")).select(
        "doc_key", evaluate_once(both).alias("all")
    )
    base = F.col("all.base")
    return found.select(
        "doc_key",
        F.inline(F.concat(base, _drop_overlapping(F.col("all.candidates"), base))),
    )


def _find_valid_matches(
    text: Column, kind: str | None, form: str, check: Callable[[Column], Column]
) -> Column:
    """The matches that pass the check, located by summing the lengths of gaps and matches."""

    def located(values: Column, gaps: Column) -> Column:
        def match(end: Column, n: Column) -> Column:
            return F.struct(
                (end - F.length(values[n])).alias("start"),
                end.alias("end"),
                F.lit(kind).cast("string").alias("kind"),
                values[n].alias("value"),
                F.right(gaps[n], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[n + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        steps = F.transform(
            values, lambda value, n: F.length(gaps[n]) + F.length(value)
        )
        return F.filter(
            F.transform(let(steps, _running_sums), match), lambda m: check(m["value"])
        )

    values = F.regexp_extract_all(text, F.lit(form), 0)
    return let(
        F.array(values, F.split(text, form)), lambda parts: located(parts[0], parts[1])
    )


def _drop_overlapping(candidates: Column, base: Column) -> Column:
    """The candidates that share no character with a base span. Candidates never overlap."""

    def marks(span: Column, number: Column) -> Column:
        places = F.sequence(span["start"], span["end"] - 1)
        return F.transform(
            places, lambda at: F.struct(at.alias("at"), number.alias("number"))
        )

    def clashing(ordered: Column) -> Column:
        seconds = F.filter(
            ordered, lambda mark, n: F.get(ordered, n - 1)["at"] == mark["at"]
        )
        return seconds["number"]

    taken = F.transform(base, lambda span: marks(span, F.lit(-1)))
    ordered = F.sort_array(F.flatten(F.concat(taken, F.transform(candidates, marks))))
    free = F.array_except(
        F.transform(candidates, lambda _, n: n), let(ordered, clashing)
    )
    apart = F.transform(free, lambda n: candidates[n])
    return F.when(F.size(base) > 0, apart).otherwise(candidates)


def _running_sums(numbers: Column) -> Column:
    """The sum up to each element. Working in blocks avoids copying a growing array each step."""

    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start).cast("array<int>"),
            lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)),
        )

    def block_at(first: Column) -> Column:
        places = F.sequence(first, F.least(first + SUM_BLOCK, F.size(numbers)) - 1)
        return F.transform(places, lambda place: numbers[place])

    def summed(blocks: Column) -> Column:
        starts = F.slice(scan(F.transform(blocks, _sum), F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks, starts, lambda b, start: F.slice(scan(b, start), 2, F.size(b))
        )

    firsts = F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(SUM_BLOCK))
    sums = F.flatten(let(F.transform(firsts, block_at), summed))
    return F.when(F.size(numbers) > 1, sums).otherwise(numbers)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))

"""Licence recognition by sentences and rules (German, Manabe and Inoue, 2010).

A text is split into sentences. Those with a legal keyword are normalised and replaced by the identifiers of
the known sentences they hold, and ordered rules then look for licences in the sequence of identifiers.
All of it is one projection of built-in functions, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.licence_rules import (
    LICENCE_CLASSES,
    NORMALISATION_RULES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from furlong.operators.skew import temp_column_name

# Stands for a legal sentence that is not known. It interrupts a rule, so an added clause is not overlooked.
UNRECOGNISED = "UNRECOGNISED"

# A sentence ends at a stop before white space, or at a line with nothing but comment marks.
_SENTENCE_END_PATTERN = r"[.!?]\s|\n[ \t\r#*/;-]*+\n"
_WORD_SEPARATOR_PATTERN = "[^a-z0-9]+"


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``licence_sentences`` (identifiers in text order), ``licences`` (sorted) and the ``licence_class``.

    The whole text is read; case, line wrapping, punctuation and comment marks do not matter. Every known
    licence in a list such as ``MIT OR GPL-3.0`` counts, and the most binding one gives the class. A grant of a
    licence without a rule, or a known text with clauses missing, added or out of order, is ``Unknown``. A null
    or empty text has no sentences, no licences and the class ``none``. Each row is judged alone, so repeated
    rows agree and an empty table gives no rows.
    """
    lowered = temp_column_name()
    found = temp_column_name()
    legal = F.filter(
        F.split(lowered, _SENTENCE_END_PATTERN),
        lambda sentence: _has_keyword(sentence, keywords),
    )
    identified = F.flatten(
        F.transform(
            legal,
            lambda sentence: _match_sentence_identifiers(
                _normalise_sentence(sentence), sentences
            ),
        )
    )
    identifiers = F.when(_has_keyword(F.col(lowered), keywords), identified).otherwise(
        F.array()
    )
    binding = F.array_max(F.array_append(F.col(f"{found}.binding"), 0))
    return (
        docs.withColumn(lowered, F.lower("text"))
        .withColumn("licence_sentences", identifiers)
        .withColumn(found, _apply_rules(F.col("licence_sentences"), rules))
        .withColumn("licences", F.array_sort(F.array_distinct(f"{found}.licence")))
        .withColumn("licence_class", F.lit(list(LICENCE_CLASSES))[binding])
        .drop(lowered, found)
    )


def _has_keyword(lowered: Column, keywords: Sequence[str]) -> Column:
    return reduce(
        lambda either, keyword: either | lowered.contains(keyword),
        keywords,
        F.lit(False),
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = F.regexp_replace(sentence, _WORD_SEPARATOR_PATTERN, " ")
    return F.trim(
        reduce(
            lambda so_far, equivalent: F.regexp_replace(so_far, *equivalent),
            NORMALISATION_RULES,
            words,
        )
    )


def _match_sentence_identifiers(
    sentence: Column, sentences: Mapping[str, str]
) -> Column:
    """Return the identifiers of the known sentences in a normalised one, which can hold several clauses.

    Each match is replaced by its identifier, which later patterns pass over, as it is in capitals.
    """
    for identifier, pattern in sentences.items():
        sentence = F.regexp_replace(sentence, rf"\b(?:{pattern})\b", identifier)
    known = F.regexp_extract_all(sentence, F.lit("[A-Z][A-Z0-9_]*"), 0)
    return F.transform(
        F.array(known),
        lambda own: F.when(F.size(own) > 0, own).otherwise(F.lit([UNRECOGNISED])),
    )[0]


def _apply_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the rules that match, in turn, what the earlier ones have left of the identifiers."""
    table = F.array(*map(_rule_struct, rules))
    nothing = F.slice(table, 1, 0)
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))

    def try_rule(state: Column, rule: Column) -> Column:
        rest = F.regexp_replace(state["rest"], rule["pattern"], F.lit("<>"))
        used = F.struct(
            rest.alias("rest"), F.array_append(state["matched"], rule).alias("matched")
        )
        is_present = state["rest"].contains(rule["needed"]) & F.regexp_like(
            state["rest"], rule["pattern"]
        )
        return F.when(is_present, used).otherwise(state)

    start = F.struct(sequence.alias("rest"), nothing.alias("matched"))
    return F.when(
        F.size(identifiers) > 0, F.aggregate(table, start, try_rule)["matched"]
    ).otherwise(nothing)


def _rule_struct(rule: LicenceRule) -> Column:
    """A rule with its pattern, and one identifier that it needs, which is far cheaper to look for."""
    needed = next(name for name in rule.sentences.split() if not name.endswith("?"))
    fields = {
        "licence": rule.licence,
        "binding": LICENCE_CLASSES.index(rule.licence_class),
        "pattern": re.sub(r"(\w+)", r"(?:<\1>)", rule.sentences).replace(" ", ""),
        "needed": f"<{needed}>",
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

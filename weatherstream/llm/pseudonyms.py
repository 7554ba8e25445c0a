"""Replace PII with format-preserving pseudonyms using only built-in Spark functions.

Each value that passes its format's validation is encoded as a number, run through a keyed Feistel
permutation, and written back in its original layout. The mapping is one-to-one and consistent
across documents, and needs no lookup table or shuffle.

Anyone with the key can restore the original values. A digest of the key appears in the query
plan, so the plans and event logs of these jobs are as sensitive as the key itself.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from weatherstream.functions.evaluation import let, evaluate_once
from weatherstream.llm.feistel import permute
from weatherstream.llm.pii_formats import FORMATS, PiiFormat, interleave


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise PII in `text` and add `pii_kinds`, the kind of each replaced value in order.

    Only valid PII values change, and text of any size keeps its length. Null text stays null. Rows
    are processed independently, so ids, ties and duplicates have no effect, and empty input produces
    empty output. Other columns are preserved, but an existing `pii_kinds` is overwritten.
    """
    return _rewrite_documents(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` using the same key."""
    return _rewrite_documents(docs, key, formats, inverse=True)


def pseudonymised_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return the text that `pseudonymise` produces, as a column expression."""
    return _rewrite_text(text, key, formats, inverse=False)["text"]


def _rewrite_documents(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    rewritten = evaluate_once(_rewrite_text(col("text"), key, formats, inverse)).alias(
        "new"
    )
    row = col("row").withField("text", col("new.text"))
    row = row.withField("pii_kinds", col("new.kinds"))
    return (
        docs.select(struct("*").alias("row"), rewritten)
        .select(row.alias("row"))
        .select("row.*")
    )


def _rewrite_text(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of the rewritten `text` and the PII `kinds` that were replaced."""
    if not key:
        raise ValueError("the key must not be empty")
    digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def replace_match(value: Column) -> Column:
        return let(
            _detect_pii_kind(value, formats),
            lambda kind: struct(
                when(kind.isNull(), value)
                .otherwise(_pseudonymise_value(value, kind, digest, formats, inverse))
                .alias("text"),
                kind.alias("kind"),
            ),
        )

    def rewrite_line(line: Column) -> Column:
        # Every format contains one of these characters, so prefilter before the costlier full regex.
        may_contain_pii = line.rlike("[0-9@=:]")
        rewritten = let(
            transform(regexp_extract_all(line, lit(pattern), 0), replace_match),
            lambda replacements: _rewrite_result(
                interleave(split(line, pattern), replacements["text"]),
                replacements["kind"],
            ),
        )
        return when(may_contain_pii, rewritten).otherwise(
            _rewrite_result(line, array().cast("array<string>"))
        )

    return let(
        transform(split(text, "\n"), rewrite_line),
        lambda lines: _rewrite_result(
            array_join(lines["text"], "\n"),
            coalesce(array_compact(flatten(lines["kinds"])), array()),
        ),
    )


def _rewrite_result(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("kinds"))


def _detect_pii_kind(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the name of the first format that matches and validates `value`, or null."""
    return coalesce(
        *(
            when(
                value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.name)
            )
            for fmt in formats
        )
    )


def _pseudonymise_value(
    value: Column, kind: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    def dispatch_by_kind(func: Callable[[PiiFormat], Column]) -> Column:
        return coalesce(*(when(kind == fmt.name, func(fmt)) for fmt in formats))

    permuted = let(
        dispatch_by_kind(lambda fmt: fmt.read(value)),
        lambda encoded: permute(encoded["digit"], encoded["radix"], key, kind, inverse),
    )
    return let(
        permuted, lambda digits: dispatch_by_kind(lambda fmt: fmt.write(value, digits))
    )

"""Named data quality rules for flagging or quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    when,
)

from tripledger.functions.values import Expr, any_of, as_column, safe_divide
from tripledger.operators.reshape import aggregate_to_rows

UNDECIDABLE = "UNDECIDABLE"


@dataclass(frozen=True)
class Rule:
    """A named condition that is true for an invalid row and null when an input is missing."""

    name: str
    condition: Expr


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each rule's result as a nullable boolean column ``is_<name>``."""
    return df.withColumns(
        {f"is_{rule.name.lower()}": as_column(rule.condition) for rule in rules}
    )


def any_rule(rules: Sequence[Rule]) -> Column:
    """Return true if any rule is violated, false if all pass, and null otherwise."""
    return any_of(rule.condition for rule in rules)


def is_quarantined(rules: Sequence[Rule]) -> Column:
    """Return the quarantine predicate, treating null as true so that no row is silently dropped."""
    return coalesce(any_rule(rules), lit(True))


def flag_array(rules: Sequence[Rule]) -> Column:
    """Return the violated rule names in rule order, as an array that may be empty but not null."""
    # Removing a placeholder supports codegen, unlike the lambda used by array_compact.
    names = [when(as_column(rule.condition), rule.name).otherwise("") for rule in rules]
    return array_remove(array(*names), "")


def quarantine_reasons(rules: Sequence[Rule]) -> Column:
    """Return the violated rule names, or only UNDECIDABLE if there are none but a rule is null."""
    undecidable = array(lit(UNDECIDABLE))
    return when(isnull(any_rule(rules)), undecidable).otherwise(flag_array(rules))


def route_clean(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(~is_quarantined(rules))


def route_quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows excluded by :func:`route_clean`, with their ``quarantine_flags``."""
    return df.filter(is_quarantined(rules)).withColumn(
        "quarantine_flags", quarantine_reasons(rules)
    )


def flags_to_columns(
    df: DataFrame, flags_col: str, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a boolean per ``columns`` entry, true if the ``flags_col`` array has any of its flags."""
    return df.withColumns(
        {
            column: any_of(array_contains(flags_col, name) for name in names)
            for column, names in columns.items()
        }
    )


def explode_flags(df: DataFrame, flags_col: str) -> DataFrame:
    """Explode ``flags_col`` into one row per ``flag``, dropping rows with no flags."""
    return df.withColumn("flag", explode(flags_col)).drop(flags_col)


def rule_hit_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the hit count, single-reason count and hit rate per quarantine reason and for ANY."""
    names = [*(rule.name for rule in rules), UNDECIDABLE]
    hit_conditions = {name: array_contains("reasons", name) for name in names}
    hit_conditions["ANY"] = size("reasons") > 0
    has_single_reason = size("reasons") == 1
    metrics = {
        name: {
            "hit_rows": count_if(is_hit),
            "sole_rows": count_if(is_hit & has_single_reason),
            "share": safe_divide(count_if(is_hit), count("*")),
        }
        for name, is_hit in hit_conditions.items()
    }
    reasons_df = df.select(quarantine_reasons(rules).alias("reasons"))
    return aggregate_to_rows(reasons_df, "rule_name", metrics)

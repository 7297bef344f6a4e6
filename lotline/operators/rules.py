"""Evaluate row-level data quality rules and count their failures."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    find_in_set,
    inline,
    lit,
    struct,
    when,
)

from lotline.feeds import Rule


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return reduce(and_, (rule.holds() for rule in rules), lit(True))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row fails, in alphabetical order."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return concat_ws(",", *(when(~rule.holds(), rule.name) for rule in sorted_rules))


def count_failures_by_rule(
    df: DataFrame, rules: Sequence[Rule], failures: Column
) -> DataFrame:
    """Count checked and failed rows per rule. ``failures`` is the output of ``failed_rules``, computed or stored."""
    counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action).alias("action"),
            count("*").alias("rows_checked"),
            count_if(find_in_set(lit(rule.name), "failures") > 0).alias("rows_failed"),
        )
        for rule in rules
    ]
    return (
        df.select(failures.alias("failures"))
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )

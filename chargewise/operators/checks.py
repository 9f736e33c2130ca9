"""Declarative data-quality rules evaluated as DataFrame aggregates.

A rule names a model (a DataFrame), a column and a check. All row-level rules
of one model (not null, boolean expressions) are fused into a single
aggregation, so each model is scanned once for them; uniqueness and accepted
values need a grouping of their own. The result is one small DataFrame with a
row per rule: ``model, column_name, rule, failures, passed``.

Semantics follow the common warehouse test conventions: ``not_null`` counts
null rows; ``unique`` counts distinct non-null values occurring twice or more;
``accepted_values`` counts distinct non-null values outside the list;
``expression`` counts rows where the predicate is false (null passes).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str
    values: Sequence = field(default_factory=tuple)
    predicate: Callable[[Column], Column] | None = None
    where: Callable[[Column], Column] | None = None


def not_null(model: str, column: str) -> Rule:
    return Rule(model, column, NOT_NULL)


def unique(model: str, column: str) -> Rule:
    return Rule(model, column, UNIQUE)


def accepted_values(model: str, column: str, values: Sequence, where=None) -> Rule:
    return Rule(model, column, ACCEPTED_VALUES, values=tuple(values), where=where)


def expression(model: str, column: str, predicate: Callable[[Column], Column]) -> Rule:
    return Rule(model, column, EXPRESSION, predicate=predicate)


def violation(rule: Rule) -> Column:
    """Row-level condition that marks a failing row (row rules only)."""
    c = F.col(rule.column)
    if rule.rule == NOT_NULL:
        return c.isNull()
    if rule.rule == EXPRESSION:
        return F.coalesce(~rule.predicate(c), F.lit(False))
    raise ValueError(f"{rule.rule} is not a row-level rule")


def row_rules(rules: Sequence[Rule], model: str) -> list[Rule]:
    """The rules of ``model`` that judge each row by itself."""
    return [r for r in rules if r.model == model and r.rule in (NOT_NULL, EXPRESSION)]


def row_failures(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Failing rows per row rule, also per group of ``by``; such counts add up over groups."""
    aggs = [F.count_if(violation(r)).alias(f"_r{i}") for i, r in enumerate(rules)]
    counts = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                 F.lit(r.rule).alias("rule"), F.col(f"_r{i}").alias("failures"))
        for i, r in enumerate(rules)]))
    return counts.select(*by, stacked.alias("_x")).select(*by, "_x.*")


def _add_up(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Total failures per rule from stored counts; a rule without any has none."""
    keys = "model string, column_name string, rule string, failures bigint"
    none = counts.sparkSession.createDataFrame([(r.model, r.column, r.rule, 0) for r in rules], keys)
    return (counts.select(*none.columns).unionByName(none).groupBy("model", "column_name", "rule")
            .agg(F.sum("failures").alias("failures")))


def _group_rule(df: DataFrame, r: Rule) -> DataFrame:
    c = F.col(r.column)
    if r.rule == UNIQUE:
        bad = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    elif r.rule == ACCEPTED_VALUES:
        scope = c.isNotNull() & ~c.isin(list(r.values))
        if r.where is not None:
            scope = scope & r.where(c)
        bad = df.where(scope).select(c).distinct()
    else:
        raise ValueError(r.rule)
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
        "failures")


def evaluate(models: dict[str, DataFrame], rules: Sequence[Rule],
             counted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``rules`` over ``models``; one row per rule, in rule order.

    ``counted`` holds stored :func:`row_failures` of models with row rules
    only; they are added up and the models' rows are not read.
    """
    parts = []
    order = {(r.model, r.column, r.rule): i for i, r in enumerate(rules)}
    for model, df in models.items():
        if of_rows := row_rules(rules, model):
            parts.append(row_failures(df, of_rows))
        parts += [_group_rule(df, r) for r in rules if r.model == model and r.rule in (UNIQUE, ACCEPTED_VALUES)]
    parts += [_add_up(counts, row_rules(rules, model)) for model, counts in (counted or {}).items()]
    result = reduce(DataFrame.unionByName, parts)
    rank = F.create_map(*[x for key, i in order.items()
                          for x in (F.lit("|".join(key)), F.lit(i))])
    return (result.withColumn("failures", F.col("failures").cast("bigint"))
            .withColumn("passed", F.col("failures") == 0)
            .withColumn("_order", rank[F.concat_ws("|", "model", "column_name", "rule")])
            .orderBy("_order").drop("_order"))


def failed_rules(results: DataFrame) -> list[str]:
    """Describe every failed rule of an evaluated result (one small collect)."""
    return [f"{r['model']}.{r['column_name']} {r['rule']}: {r['failures']} failures"
            for r in results.where(~F.col("passed")).collect()]

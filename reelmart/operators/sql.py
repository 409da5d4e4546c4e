"""Run a SQL query over DataFrames using query-scoped table names."""

import re
import uuid
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

# Leaf plan nodes that do not read a table.
_NON_TABLE_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}

# A semicolon followed only by semicolons, whitespace or comments. May match in a string literal.
_TRAILING_SEMICOLON = re.compile(r";(?=(\s|;|--.*$|/\*(?s:.*?)\*/)*\Z)", re.MULTILINE)


def sql_over_frames(
    spark: SparkSession, statement: str, frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with each DataFrame in `frames` available as a table under its name.

    The names are bound as CTEs, so session views are neither modified nor accessible. Referencing
    any other table raises a ValueError naming it, even if the session could have resolved it.
    """
    views = {name: f"frame_{uuid.uuid4().hex}" for name in frames}
    ctes = [
        f"`{name.replace('`', '``')}` AS (TABLE {view})" for name, view in views.items()
    ]
    try:
        for name, view in views.items():
            frames[name].createTempView(view)
        result = _analyze(spark, f"WITH {', '.join(ctes)}" if ctes else "", statement)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        name = error.getMessageParameters()["relationName"].replace("`", "")
        raise ValueError(f"Tables not supplied: {name}") from None
    finally:
        # Unlike spark.catalog.dropTempView, this does not uncache the caller's DataFrames.
        for view in views.values():
            spark._jsparkSession.sessionState().catalog().dropTempView(view)

    if unknown_tables := set(
        _find_referenced_tables(result._jdf.queryExecution().analyzed())
    ) - {*views.values()}:
        raise ValueError(f"Tables not supplied: {', '.join(sorted(unknown_tables))}")
    return result


def _analyze(spark: SparkSession, with_clause: str, statement: str) -> DataFrame:
    """Analyze `statement`, wrapped in parentheses so that only queries parse.

    On a parse error, retries with the statement truncated at each candidate trailing semicolon,
    letting Spark's parser determine which one terminates it.
    """
    semicolon_offsets = [
        match.start() for match in _TRAILING_SEMICOLON.finditer(statement)
    ]
    errors = []
    for end in [len(statement), *semicolon_offsets]:
        try:
            return spark.sql(f"{with_clause} (\n{statement[:end]}\n)")
        except ParseException as error:
            errors.append(error)
    raise errors[-1]


def _find_referenced_tables(plan, alias: str | None = None) -> Iterator[str]:
    """Yield the views and tables in a plan and its subqueries.

    The plan must be analyzed so that name scopes are already resolved.
    """
    node_name = plan.nodeName()
    children = [
        seq.apply(i)
        for seq in (plan.children(), plan.subqueries())
        for i in range(seq.size())
    ]
    if node_name == "View":
        yield plan.desc().identifier().table()
    elif not children and node_name not in _NON_TABLE_NODES:
        yield alias or plan.simpleString(3)
    else:
        for child in children:
            yield from _find_referenced_tables(
                child, plan.alias() if node_name == "SubqueryAlias" else None
            )

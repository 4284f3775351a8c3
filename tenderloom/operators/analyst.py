"""Ad-hoc SQL for analysts."""

import re
from collections.abc import Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
)

from tenderloom.operators.ranking import SortOrder

# Logical plan nodes that only read catalog metadata, and nodes that wrap another statement.
_METADATA_COMMANDS = {
    "DescribeRelation",
    "DescribeColumn",
    "DescribeFunction",
    "ShowTables",
    "ShowColumns",
    "ShowFunctions",
}
_WRAPPER_PLAN_ACCESSORS = {
    "ExplainCommand": "logicalPlan",
    "DescribeQueryCommand": "plan",
}

# Plan nodes, other than commands, that have side effects as early as Spark's analysis phase.
_SIDE_EFFECT_PATTERN = re.compile(r"Statement|Insert|ExecuteImmediate|Compound|Call")

# Plan nodes that let a query run arbitrary programs or Java methods.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class InvalidQueryError(ValueError):
    """Raised when the SQL is not a single, well-formed, read-only statement."""


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, whose temporary views are hidden from the caller's session."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def run_read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single query, or an EXPLAIN, DESCRIBE or SHOW statement, against the session's views.

    The statement's logical plans are validated before execution. Anything that modifies data,
    schemas or configuration is rejected, as are script transforms and reflection. A query can still
    read any file that the session has access to.
    """
    session_state = spark._jsparkSession.sessionState()
    try:
        plan = session_state.sqlParser().parsePlan(statement)
    except ParseException as error:
        raise InvalidQueryError(
            f"this is not one well-formed statement: {statement}"
        ) from error
    while plan.nodeName() in _WRAPPER_PLAN_ACCESSORS:
        plan = getattr(plan, _WRAPPER_PLAN_ACCESSORS[plan.nodeName()])()
    if plan.nodeName() not in _METADATA_COMMANDS:
        if _has_side_effects(spark, plan):
            raise InvalidQueryError(f"only reading is allowed, not: {statement}")
        skip_mode = getattr(
            spark._jvm, "org.apache.spark.sql.execution.CommandExecutionMode"
        ).SKIP()
        if _CODE_EXECUTION_PATTERN.search(
            session_state.executePlan(plan, skip_mode).analyzed().toJSON()
        ):
            raise InvalidQueryError(
                f"a query may not run scripts or Java methods: {statement}"
            )
    return spark.sql(statement)


def _has_side_effects(spark: SparkSession, plan: Any) -> bool:
    command_class = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.plans.logical.Command"
    )._java_lang_class
    if command_class.isInstance(plan) or _SIDE_EFFECT_PATTERN.search(plan.nodeName()):
        return True
    children = plan.children()
    return any(
        _has_side_effects(spark, children.apply(index))
        for index in range(children.size())
    )


def result_preview(
    result: DataFrame,
    order_by: SortOrder,
    max_rows: int = 50,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return one row with the first `max_rows` rows by `order_by` as a JSON array in `result`, and the total `row_count`.

    Each previewed row is serialized as a JSON object of the selected `columns`.
    """
    head = result.orderBy(*order_by).limit(max_rows)
    serialized = head.select(
        monotonically_increasing_id().alias("position"),
        to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("json"),
    )
    json_objects = array_join(
        sort_array(collect_list(struct("position", "json")))["json"], ","
    )
    preview = serialized.agg(concat(lit("["), json_objects, lit("]")).alias("result"))
    return preview.withColumn("row_count", result.agg(count("*")).scalar())

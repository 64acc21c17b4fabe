"""Plan properties: no Python UDFs, and work that does not grow with the column count."""

from __future__ import annotations

from tablecheck.operators import quality
from tablecheck.operators.compare import Comparison
from tablecheck.operators.transforms import expression_hook

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def wide_pair(spark, path, ncols):
    spark.range(200).selectExpr("id", *[f"CAST(id % {i + 2} AS STRING) AS c{i}" for i in range(ncols)]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_comparison_joins_do_not_grow_with_columns(spark, scratch):
    joins = []
    for ncols in (2, 12):
        df = wide_pair(spark, f"{scratch}/c{ncols}", ncols)
        other = df.where("id % 7 <> 0")
        counts = Comparison.of(df, other, ["id"]).counts()
        plan = plan_of(counts)
        assert not any(node in plan for node in PYTHON_NODES)
        joins.append(plan.count("Join"))
    assert joins[0] == joins[1]


def test_strict_cells_move_rows_whole(spark, scratch):
    df = wide_pair(spark, f"{scratch}/s", 12)
    plan = plan_of(Comparison.of(df, df.where("id % 7 <> 0"), ["id"]).strict_cells())
    assert plan.count("Exchange hashpartitioning") <= 4
    assert not any("column_name" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_expression_hook(spark):
    df = spark.createDataFrame([(1, "ada"), (None, "bo")], "k int, name string")
    out = df.transform(expression_hook({"name": "upper(name)", "k": "CAST(k AS BIGINT)"}, "k IS NOT NULL"))
    assert out.collect() == [(1, "ADA")] and out.schema["k"].dataType.simpleString() == "bigint"

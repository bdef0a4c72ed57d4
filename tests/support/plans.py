"""Helpers for inspecting Spark physical plans."""

import re

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_and_sort_columns(df):
    """Return the names of the columns that the plan shuffles, broadcasts or sorts."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(
        r"^\(\d+\) (?:\w*Exchange|Sort)\b.*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))

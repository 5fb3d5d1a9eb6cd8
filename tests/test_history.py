from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import functions as F

from tableferry.history import failures, forecasts, queries
from tableferry.sources.exports import read_tables
from tests.support import to_multiset, connect_duckdb, make_export_df

RISK_INPUTS = ("sync_reports", "migration_requests", "source_objects")
BASELINE_FAILURE_RATE_SQL = """
    SELECT status_code = 'FAILED' AS failed, coalesce(
        avg(failed::INT) FILTER (finished_at < '2024-03-21')
            OVER (PARTITION BY job_kind, lower(o.provider)), 0)
    FROM (SELECT DISTINCT * FROM sync_reports)
    LEFT JOIN migration_requests USING (request_id)
    LEFT JOIN source_objects AS o ON source_name = 'hive_metastore.' || full_name
    QUALIFY finished_at >= '2024-03-21'
"""


def compute_auc(predictions):
    """Return ROC AUC: the probability that a failure outscores a success, counting ties as half."""
    success_risks = sorted(risk for failed, risk in predictions if not failed)
    failure_risks = [risk for failed, risk in predictions if failed]
    u_statistic = (
        sum(
            bisect_left(success_risks, risk) + bisect_right(success_risks, risk)
            for risk in failure_risks
        )
        / 2
    )
    return u_statistic / (len(success_risks) * len(failure_risks))


def test_risk_model_outperforms_baseline_on_holdout_attempts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    predictions = (
        queries.failure_risk_model(spark, folder).select("failed", "risk").collect()
    )
    baseline = connect_duckdb(folder).sql(BASELINE_FAILURE_RATE_SQL).fetchall()

    assert len(predictions) == len(baseline)
    assert compute_auc(predictions) > compute_auc(baseline)


def test_holdout_labels_do_not_leak_into_risk_predictions(spark, export_folder):
    reports_df, *other_dfs = read_tables(spark, export_folder, *RISK_INPUTS)
    relabeled_df = reports_df.withColumn(
        "status_code", F.expr("if(finished_at >= '2024-03-21', 'FAILED', status_code)")
    )

    def predict_risks(df):
        return to_multiset(
            forecasts.predict_failure_risks(df, *other_dfs, date(2024, 3, 21)).drop(
                "failed"
            )
        )

    assert predict_risks(reports_df) == predict_risks(relabeled_df)
    assert all(0 < risk < 1 for _, risk in predict_risks(reports_df))


def test_risk_defaults_to_one_half_without_training_data(spark, awkward_folder):
    input_dfs = read_tables(spark, awkward_folder, *RISK_INPUTS)
    predictions_df = forecasts.predict_failure_risks(
        *input_dfs, score_from=date(2000, 1, 1)
    )
    assert to_multiset(predictions_df.select("risk")) == {(0.5,): 600}


def test_messages_differing_in_names_and_numbers_share_a_template(spark):
    # These tracebacks and addresses are synthetic test data.
    messages = [
        "Traceback:\n  File 'a.py', line 3\nAssertionError: column net_eur differs for sales.x",
        "AssertionError: column batch differs for hr_2.staff\n",
        "AssertionError: row totals differ for sales.orders",
        "a.b.AuthError: [DENIED] kim@corp.example may not create `lake`.`x`",
        "AuthError: [DENIED] lee@corp.example may not create lake.y.z",
        "OSError: first\nIOException: gave up after 3 tries on node-7.\n\tat a.B.c(B.java:1)",
        "IOException: gave up after 12 tries on s3://bucket/key.",
        "run cancelled",
        "",
        None,
    ]
    records = [
        {
            "report_id": n,
            "request_id": 1,
            "status_code": "FAILED",
            "status_text": message,
        }
        for n, message in enumerate(messages)
    ]
    groups_df = failures.group_failures_by_template(
        make_export_df(spark, "sync_reports", *records, *records)
    )

    assert to_multiset(
        groups_df.select("error_class", "template", "failures")
    ) == to_multiset(
        [
            ("AssertionError", "column <*> differs for <*>", 2),
            ("AssertionError", "row totals differ for <*>", 1),
            ("AuthError", "<*> may not create <*>", 2),
            ("IOException", "gave up after <*> tries on <*>.", 2),
            ("unknown", "run cancelled", 1),
            ("unknown", "(no message)", 2),
        ]
    )


def test_every_failure_is_in_exactly_one_message_group(spark, export_folder):
    failure_count_sql = "SELECT count(DISTINCT report_id) FROM sync_reports WHERE status_code = 'FAILED'"
    groups_df = queries.failure_message_groups(spark, export_folder)
    expected = connect_duckdb(export_folder).sql(failure_count_sql).fetchall()
    assert to_multiset(groups_df.agg(F.sum("failures"))) == to_multiset(expected)

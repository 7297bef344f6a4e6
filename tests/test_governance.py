import pytest
from pyspark.errors import AnalysisException

from lotline.governance.apply import (
    APPLIED,
    SKIPPED,
    apply_governance,
    governed_view_name,
    list_active_policies,
    set_admins,
)
from lotline.operators.frames import create_literal_df
from tests.support import collect_sorted


@pytest.fixture
def gold(spark, warehouse):
    # The investigator's name is fictional.
    sites_df = create_literal_df(
        spark,
        [("T1", "Ada Example"), ("T2", None)],
        "site_id string, principal_investigator string",
    )
    event_rows = [("SAE", None), ("Severe", None), (None, None)]
    events_df = create_literal_df(
        spark, event_rows, "severity string, patient_age_band string"
    )
    warehouse.overwrite("dim_site", sites_df, "Sites.")
    warehouse.overwrite("fact_adverse_event", events_df, "Events.")
    return warehouse


def seen(warehouse):
    sites_df = warehouse[governed_view_name("dim_site")]
    events_df = warehouse[governed_view_name("fact_adverse_event")]
    return collect_sorted(sites_df, "principal_investigator"), collect_sorted(
        events_df, "severity"
    )


def test_governed_views_reflect_current_admin_membership(spark, gold):
    viewer_rows = [("REDACTED",), ("REDACTED",)], [("Severe",)]
    apply_governance(gold)
    assert seen(gold) == viewer_rows
    set_admins(gold, ["o'other", spark.sql("SELECT session_user()").first()[0]])
    apply_governance(gold)
    assert seen(gold) == ([(None,), ("Ada Example",)], [(None,), ("SAE",), ("Severe",)])
    set_admins(gold, ["o'other"])
    assert seen(gold) == viewer_rows


def test_viewer_cannot_infer_restricted_values_with_filters(spark, gold):
    apply_governance(gold)
    other_session = spark.newSession()
    assert (
        other_session.table(gold.name("governed_dim_site"))
        .filter("principal_investigator LIKE 'Ada%'")
        .isEmpty()
    )
    assert (
        other_session.table(gold.name("governed_fact_adverse_event"))
        .filter("severity = 'SAE'")
        .isEmpty()
    )


def test_policy_functions_are_callable_from_sql(spark, gold):
    apply_governance(gold)
    query = f"SELECT {gold.name('shown_investigator')}('anyone'), {gold.name('event_is_visible')}('SAE')"
    assert tuple(spark.sql(query).first()) == ("REDACTED", False)


def test_apply_governance_is_idempotent_and_does_not_rewrite_files(gold):
    files = gold["dim_site"].inputFiles()
    outcomes = apply_governance(gold)
    policies = collect_sorted(list_active_policies(gold))
    assert (apply_governance(gold), collect_sorted(list_active_policies(gold))) == (
        outcomes,
        policies,
    )
    assert gold["dim_site"].inputFiles() == files


def test_tag_on_missing_table_is_skipped(gold):
    assert list(apply_governance(gold).values()) == [APPLIED] * 5 + [SKIPPED]


def test_job_fails_when_access_policy_cannot_be_applied(spark, gold):
    gold.overwrite(
        "dim_site", spark.range(1), "Sites whose sensitive column has another name."
    )
    with pytest.raises(AnalysisException):
        apply_governance(gold)

"""The gold marts equal slow, obvious reference SQL on the test feeds."""

import pytest

from opslake.plans import gold, gold_sql
from tests.support import assert_same, duck

CASES = [
    (gold.logistics_readiness_job, gold_sql.LOGISTICS_READINESS_SQL),
    (gold.effective_unit_strength_job, gold_sql.EFFECTIVE_UNIT_STRENGTH_SQL),
    (gold.threat_assessment_job, gold_sql.THREAT_ASSESSMENT_SQL),
    (gold.alerts_with_commands_job, gold_sql.ALERTS_WITH_COMMANDS_SQL),
    (gold.engagement_analysis_job, gold_sql.ENGAGEMENT_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    expected = duck(root).execute(sql).df()
    assert len(expected) > 0
    assert_same(job(spark, root), expected)

import pytest

from statloom.plans import trade
from tests.oracle import assert_same

CASES = [
    ("titled_header_detect", trade.titled_header_detect, trade.TITLED_HEADER_DETECT_SQL),
    ("trade_file_months", trade.trade_file_months, trade.TRADE_FILE_MONTHS_SQL),
    ("inbox_file_filter", trade.inbox_file_filter, trade.INBOX_FILE_FILTER_SQL),
    ("trade_by_commodity_append", trade.trade_by_commodity_append, trade.TRADE_BY_COMMODITY_APPEND_SQL),
    ("trade_monthly_totals", trade.trade_monthly_totals, trade.TRADE_MONTHLY_TOTALS_SQL),
    ("trade_top_partners", trade.trade_top_partners, trade.TRADE_TOP_PARTNERS_SQL),
    ("trade_chapter_share", trade.trade_chapter_share, trade.TRADE_CHAPTER_SHARE_SQL),
    ("trade_month_gaps", trade.trade_month_gaps, trade.TRADE_MONTH_GAPS_SQL),
    ("period_profile", trade.period_profile, trade.PERIOD_PROFILE_SQL),
    ("trade_revision_report", trade.trade_revision_report, trade.TRADE_REVISION_REPORT_SQL),
    ("trade_text_in_numbers", trade.trade_text_in_numbers, trade.TRADE_TEXT_IN_NUMBERS_SQL),
    ("sheet_safe_export", trade.sheet_safe_export, trade.SHEET_SAFE_EXPORT_SQL),
    ("reconcile_copies", trade.reconcile_copies, trade.RECONCILE_COPIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_profile_approx_within_bounds(spark, sf001):
    from tests.oracle import duck
    approx = {r.month: r for r in trade.period_profile_approx(spark, sf001).collect()}
    _, exact_rows = duck(sf001, trade.PERIOD_PROFILE_SQL)
    assert len(approx) == len(exact_rows)
    for month, rows, blank, states, countries, chapters in exact_rows:
        a = approx[month]
        assert (a.rows, a.blank_values) == (rows, blank)
        for got, want in ((a.states, states), (a.countries, countries), (a.chapters, chapters)):
            if want <= 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def test_quantiles_rank_error(spark, sf001):
    import math
    from tests.oracle import duck
    got = {(r.hs, r.type_of_trade): r for r in trade.trade_value_quantiles_approx(spark, sf001).collect()}
    _, vals = duck(sf001, trade.TRADE_RESHAPED_SQL +
                   "SELECT hs, type_of_trade, list_sort(list(trade_values)) FROM reshaped WHERE trade_values IS NOT NULL GROUP BY ALL")
    assert len(got) == len(vals)
    for hs, tt, xs in vals:
        r = got[(hs, tt)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)

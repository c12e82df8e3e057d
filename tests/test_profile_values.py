"""Values of profile lookups, the basket summary and brief contexts, worked out in plain Python from their inputs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from dealerpulse import jobs
from dealerpulse.operators import profiles


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, request):
    folder = request.getfixturevalue("sf0001")
    path = f"{tmp_path_factory.mktemp('profiles')}/profiles"
    jobs._profiles(spark, folder).write.parquet(path)
    return spark.read.parquet(path), folder


def test_dealer_codes_are_those_of_profiles(spark, stored):
    table, folder = stored
    assert sorted(r[0] for r in jobs._run(spark, folder).dealer_codes().collect()) == sorted(r[0] for r in table.select("dealer_code").collect())


def test_lookup_returns_whole_profiles_once(stored):
    table, _ = stored
    rows = {r["dealer_code"]: r for r in table.collect()}
    codes = sorted(rows)[:2]
    found = profiles.dealer_lookup(table, [codes[0], codes[1], codes[0], "no such dealer", codes[0] + " "]).collect()
    assert sorted(found, key=lambda r: r["dealer_code"]) == [rows[c] for c in codes]


def test_overview_copies_fields_of_six_sections(stored):
    table, _ = stored
    rows = {r["dealer_code"]: r for r in table.collect()}
    found = profiles.dealer_overview(table).collect()
    assert {r["dealer_code"] for r in found} == rows.keys() and {r["total_dealers"] for r in found} == {len(rows)}
    of = lambda kpis, section, field: kpis[section][field] if kpis[section] else None
    for r in found:
        kpis = rows[r["dealer_code"]]["kpis"]
        assert r["segment"] == of(kpis, "abc_segmentation", "segment") and r["M1_AchvPct"] == of(kpis, "sale_revenue_vs_target", "M1_AchvPct")
        assert r["sales_performance_tag"] == of(kpis, "revenue_yoy", "sales_performance_tag") and r["turnover_score"] == of(kpis, "high_turnover_low_activity", "turnover_score")
        assert r["customer_count_trend"] == of(kpis, "customer_trend", "customer_count_trend")
        assert (r["declining_categories"] is None) == (kpis["mom_decline"] is None)


def test_brief_context_names_what_it_counts(spark, stored):
    _, folder = stored
    contexts = jobs.brief_context(spark, folder).collect()
    mix = defaultdict(list)
    for r in jobs.top_mix_gaps(spark, folder).collect():
        mix[r["dealer_code"], r["kind"]].append(r["aftersales_category"])
    digests = {r["dealer_code"]: r for r in jobs.last_visit_digest(spark, folder).collect()}
    peers = {r["dealer_code"]: r["peer_match"] for r in jobs.match_peer_benchmark(spark, folder).collect()}
    assert {c["dealer_code"] for c in contexts} == digests.keys()
    for c in contexts:
        dealer = c["dealer_code"]
        assert (c["mix_opportunities"], c["mix_risks"]) == (len(mix[dealer, "opportunity"]), len(mix[dealer, "risk"]))
        assert all(category in c["context"] for kind in ("opportunity", "risk") for category in mix[dealer, kind])
        assert c["has_last_visit"] == digests[dealer]["has_visit"] and digests[dealer]["digest"] in c["context"]
        assert c["peer_match"] == peers.get(dealer, "none") and c["context"].startswith(f"Dealer: {dealer} ")

"""The open-form reports agree with the queries they summarise."""

from slowship.plans import exploration, registry


def test_monitoring_summary_agrees_with_registry_queries(spark, odd):
    summary = {(r["registry"], r["section"], r["metric"]): r["value"]
               for r in registry.monitoring_summary_job(spark, odd).collect()}
    latest = registry.latest_registry_records_job(spark, odd).collect()
    champs = {r["registry"]: r for r in registry.champion_by_registry_job(spark, odd).collect()}
    entries = {(r["registry"], r["version"]): r for r in registry.read_registry(spark, odd).collect()}
    assert latest
    for r in latest:
        reg = r["registry"]
        assert summary[(reg, "registry", "records")] == str(r["records"])
        assert summary[(reg, "latest", "latest_version")] == r["latest_version"]
        assert summary[(reg, "champion", "champion_version")] == champs[reg]["champion_version"]
        champion = entries.get((reg, champs[reg]["champion_version"]))
        assert summary[(reg, "champion", "champion_model_type")] == (champion and champion["model_type"])
        assert summary[(reg, "champion", "champion_params")] == (champion and champion["model_params"])
        assert summary[(reg, "registry", "versions")] == str(champs[reg]["versions"])


def test_exploration_report_holds_every_section(spark, odd):
    report = exploration.exploration_report_job(spark, odd)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"monthly_order_counts", "label_counts", "slow_rate_by_calendar", "top_slow_segments",
                        "numeric_histograms", "numeric_densities", "box_stats_by_label",
                        "numeric_correlations", "top_missing_columns", "dataset_overview"}
    rows = {r["metric"]: r["value"] for r in report.where("section = 'dataset_overview'").collect()}
    overview = exploration.dataset_overview_job(spark, odd).first()
    assert rows["rows"] == overview["rows"] and rows["duplicate_ratio"] == overview["duplicate_ratio"]
    months = report.where("section = 'monthly_order_counts' AND metric = 'orders'").groupBy().sum("value").first()[0]
    assert months == overview["rows"]

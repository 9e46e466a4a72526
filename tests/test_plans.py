"""Physical plans: the shapes the jobs rely on to scale."""

import contextlib
import io

from censusflow.plans import lake_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()



def final_plan(df):
    """The adaptive plan as it ran (its initial-plan section cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_reports_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in [lake_jobs.country_totals, lake_jobs.largest_cities, lake_jobs.sex_shares,
                lake_jobs.fastest_growing, lake_jobs.census_file_validation, lake_jobs.run_request_dispatch]:
        p = plan(job(spark, folder))
        assert "Python" not in p, job.__name__


def test_newest_year_and_top_k_are_limited_per_task(spark, data_root):
    for job in [lake_jobs.country_totals, lake_jobs.largest_cities, lake_jobs.sex_shares]:
        assert "WindowGroupLimit" in plan(job(spark, f"{data_root}/sf0.001")), job.__name__


def exchange_children(plan_text):
    """The operator right below each hash exchange of a plan tree string."""
    lines = plan_text.splitlines()
    out = []
    for n, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and n + 1 < len(lines):
            out.append(lines[n + 1].strip(" +-*()0123456789:"))
    return out


def test_every_report_shuffle_is_combined_map_side(spark, data_root):
    """Rows of one copy group, series or city never reach one task whole:
    each hash exchange of a report carries partial aggregates."""
    folder = f"{data_root}/sf0.001"
    for job in [lake_jobs.country_totals, lake_jobs.city_totals, lake_jobs.sex_shares, lake_jobs.growth_ratios]:
        children = exchange_children(plan(job(spark, folder)))
        assert children, job.__name__
        for child in children:
            assert child.startswith(("HashAggregate", "SortAggregate", "WindowGroupLimit")), (job.__name__, child)


def test_top_k_is_a_take_ordered(spark, data_root):
    p = plan(lake_jobs.fastest_declining(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in p


def explained(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_runs_before_the_shuffle(spark, data_root):
    text = explained(lake_jobs.fastest_growing(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(value), Not(EqualTo(value,))]" in text
    scan_filter = text.split("(2) Filter")[1].split("(3)")[0]
    assert "try_cast(year" in scan_filter and ">= 2010" in scan_filter


def test_dispatch_reads_only_its_columns(spark, data_root):
    text = explained(lake_jobs.run_request_dispatch(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<request_id:bigint,args:array<string>>" in text


def test_delivery_lines_are_never_shuffled(spark, data_root):
    df = lake_jobs.ingest_census_csv(spark, f"{data_root}/sf0.001")
    assert df.count() > 0
    from censusflow.sources.census_lines import census_observations
    lines = spark.read.parquet(f"{data_root}/sf0.001/census_files.parquet")
    p = final_plan(census_observations(lines))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_reports_over_a_series_bucketed_table_shuffle_only_country_results(spark, data_root):
    from censusflow.plans import reports
    from censusflow.sinks import write_series_table

    obs = lake_jobs.totals_observations(spark, f"{data_root}/sf0.01")
    write_series_table(obs, "series_obs_test", buckets=4, mode="overwrite")
    table = spark.table("series_obs_test")
    for report in [reports.country_totals, reports.large_city_counts]:
        text = final_plan(report(table))
        exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
        keys = [line.split("hashpartitioning(")[1].split(")")[0] for line in exchanges]
        assert keys and all(k.startswith("country#") and "city" not in k for k in keys), keys
        assert sorted(map(tuple, report(table).collect())) == sorted(map(tuple, report(obs).collect()))


def test_without_copy_removal_the_scan_reads_only_used_columns(spark, data_root):
    from censusflow.plans import reports
    from censusflow.sources.lake import read_observations

    obs = read_observations(spark, f"{data_root}/sf0.001/city_population.parquet", drop_copies=False)
    text = explained(reports.country_totals(obs))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<country:string,year:string,city:string,city_type:string,value:string>"

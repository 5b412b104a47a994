"""End-to-end tests for the CLI commands."""

from lingomart.cli import main
from lingomart.queries import matching_sql, reports_sql
from lingomart.queries.dataset import AS_OF_DAY
from lingomart.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows


def test_import_match_audit_and_repair(spark, awkward, tmp_path, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "partners")
    input_paths = [
        f"{awkward.path}/{name}.parquet" for name in ("dim_members", "fct_logins")
    ]
    assert main(["import-tables", *input_paths, warehouse_path]) == 0
    assert main(["match", warehouse_path, output_path, "--as-of", str(AS_OF_DAY)]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), awkward.sql(matching_sql.PARTNER_MATCH_AS_OF)
    )
    assert [
        main([command, warehouse_path]) for command in ("audit", "repair", "audit")
    ] == [1, 0, 0]
    assert capsys.readouterr().out.endswith("faulty facts: 0\n")


def test_rejected_load_exits_with_code_1(folder, tmp_path):
    partition_dir = tmp_path / "landing" / "file_stamp=2022-06-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "members.csv").write_text("header\n,,,,2022-06-01,,,,7\n")
    load_args = ["load", str(partition_dir.parent), str(tmp_path / "warehouse")]
    assert main([*load_args, "--strict"]) == 1
    assert main([*load_args, "--day", "2022-06-01"]) == 0
    assert (
        main([*load_args, "--day", "2022-06-09"]) == 1
    ), "nothing has landed for that day"
    assert Warehouse(folder / "warehouse").facts().count() == 1
    assert main(["roll-back", load_args[-1], "2022-06-01"]) == 0
    assert Warehouse(folder / "warehouse").facts().count() == 0


def test_query_command_writes_result_to_parquet(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "reports.login_streaks", awkward.path, output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), awkward.sql(reports_sql.LOGIN_STREAKS)
    )


def test_plan_recrawl_reports_runs_without_search_form(spark, awkward, empty, tmp_path):
    pages_path = f"{awkward.path}/result_pages.parquet"
    forms_path = f"{empty.path}/search_forms.parquet"
    assert main(["plan-recrawl", pages_path, forms_path, str(tmp_path)]) == 1
    assert (
        not spark.read.parquet(str(tmp_path)).filter("reason = 'unreadable'").isEmpty()
    )

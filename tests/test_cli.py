"""Each CLI command runs its job and writes to the specified output path."""

import shutil
from pathlib import Path

import pytest

from tests.support import samples
from tests.support.together import run_cases
from tillsight.cli.main import build_parser, main
from tillsight.jobs import training
from tillsight.schemas import INPUTS
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import table_path

# Maps each command line to one of the tables it publishes.
PUBLISH_COMMANDS = {
    "land-exports --exports={export_files}": "raw_lines",
    "upsert-exports --exports={export_files}": "ledger",
    "segment-customers --purchases={invoice_lines}": "customer_segments",
    "choose-k --purchases={invoice_lines}": "centres",
    "refine-centres --purchases={invoice_lines} --model={data}": "centres",
    "build-lists --purchases={invoice_lines} --list-length=2 --catalog-size=all": "catalog",
    "predict-segments --model={trained} --requests={segment_requests}": "segment_answers",
    "look-up-products --lists={trained} --requests={product_requests}": "product_answers",
    "analyze-returns --lines={invoice_lines}": "return_rates",
    "merge-features --lines={invoice_lines} --base-before=2023-02-01": "customers",
    "restate-revenue --lines={invoice_lines} --by-file": "corrections",
    "snapshots --purchases={invoice_lines} --months 2023-01-31 2023-02-28": "snapshots",
    "segment-history --purchases={invoice_lines} --model={data}": "open_periods",
    "stream-exports --exports={export_files}": "quarantine",
    "stream-monitor --requests={segment_requests} --model={data}": "hourly_outcomes",
    "stream-daily-sales --lines={invoice_lines}": "daily_sales",
    "stream-top-products --lines={invoice_lines}": "rankings",
    "stream-segments --lines={invoice_lines} --model={trained}": "customers",
    "stream-centres --lines={invoice_lines} --model={trained}": "centre_history",
    "stream-shared-buyers --lines={invoice_lines} --lists={trained}": "pair_counts",
    "query --name=top_countries --data={data}": "top_countries",
}
APPEND_COMMANDS = [
    "stream-predictions --requests={segment_requests} --model={trained}",
    "stream-lookups --requests={product_requests} --lists={trained}",
]


@pytest.fixture(scope="module")
def run(gift_shop, tmp_path_factory):
    """Return a CLI runner that fills placeholders with gift shop table and model paths."""
    root = tmp_path_factory.mktemp("cli")
    tables = samples.edge_case_tables() | {"invoice_lines": samples.gift_shop_lines()}
    paths = {name: table_path(str(root), name) for name in INPUTS}
    data_dir = samples.write_data_dir(root / "data", tables)
    for name, table_dir in paths.items():
        Path(table_dir).mkdir()
        shutil.copy(table_path(data_dir, name), table_dir)
    paths |= {
        "data": data_dir,
        "trained": training.train(gift_shop, f"{root}/trained").location,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.fixture(scope="module")
def finished(request, run, tmp_path_factory):
    """Map each selected command to a completed future holding its exit code and output path."""
    root = tmp_path_factory.mktemp("outputs")

    def run_with_isolated_output(command):
        output = f"{root}/{name_of(command)}"
        return run(f"{command} --output={output}"), output

    return run_cases(request, run_with_isolated_output)


def name_of(command):
    return command.split()[0]


@pytest.mark.parametrize("case", PUBLISH_COMMANDS, ids=name_of)
def test_command_publishes_table(spark, finished, case):
    exit_code, output = finished[case].result()
    assert exit_code == 0
    assert not PublishedTables(spark, output).read(PUBLISH_COMMANDS[case]).isEmpty()


@pytest.mark.parametrize("case", APPEND_COMMANDS, ids=name_of)
def test_command_appends_results(spark, finished, case):
    exit_code, output = finished[case].result()
    assert exit_code == 0
    assert not spark.read.parquet(output).isEmpty()


def test_clean_train_and_refresh_end_to_end(spark, run, tmp_path, output):
    assert (
        run(f"clean-exports --exports={{export_files}} --output={tmp_path}/clean") == 0
    )
    assert run(f"train --purchases={tmp_path}/clean --output={output}") == 0
    assert run(f"refresh-lists --lines={{invoice_lines}} --lists={output}") == 0
    assert PublishedTables(spark, output).read("catalog").count() == 4


def test_audiences_writes_table_and_prints_counts(spark, run, output, capsys):
    command = "audiences --purchases={invoice_lines} --model={trained}"
    assert run(f"{command} --output={output}") == 0
    assert "High-Value" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/audiences").count() == 5


def test_list_length_and_catalog_size_are_configurable(spark, run, output):
    size_args = "--list-length=1 --catalog-size=3"
    assert (
        run(f"train --purchases={{invoice_lines}} {size_args} --output={output}") == 0
    )
    assert PublishedTables(spark, output).read("recommendations").count() == 3


def test_similar_to_prints_similar_products(run, capsys):
    assert run("similar-to --purchases={invoice_lines} --product=MUG") == 0
    assert "LAMP" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("train --purchases={segment_requests}", "invoice_no is missing"),
        ("analyze --exports={data}/nowhere", "'export_files' is missing"),
        (
            "stream-lookups --requests={product_requests} --lists={data}",
            "'recommendations'",
        ),
    ],
)
def test_invalid_input_logs_error_and_exits_nonzero(
    run, output, caplog, command, message
):
    assert run(f"{command} --output={output}") == 1
    assert message in caplog.text


def test_path_argument_without_default_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["train", "--purchases=lines"])

import pytest

from stationlab.cli import main
from stationlab.plans.catalog import JOBS
from tests.support import (
    assert_same_rows,
    read_output_lines,
    day,
    make_reading,
    station,
)


@pytest.fixture
def data(spark, tables):
    return tables(
        temperature_readings=[
            make_reading(1, f"2013-07-0{n}", "12:00:00", 12.0) for n in (1, 2)
        ],
        stations=[station(1, 1, 58.0, 14.0)],
        forecast_targets=[(5, 58.0, 14.0, day("2013-07-02"))],
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_forecast_for_single_location(data, tmp_path):
    place_args = ["--place", "58", "14", "2013-07-01"]
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "forecast",
                "--data",
                data,
                "--output",
                output_dir,
                *place_args,
                "--hours",
                "6",
                "18",
            ]
        )
        == 0
    )
    evening, morning = read_output_lines(output_dir)
    assert [float(field) for field in evening.split(";")] == pytest.approx(
        [18, 1, 12, 12]
    )
    assert morning == "6;0;;"


def test_forecast_for_targets_table(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    options = ["--hours", "24", "--bandwidths", "50", "10", "0.1"]
    assert main(["forecast", "--data", data, "--output", output_dir, *options]) == 0
    assert_same_rows(spark.read.parquet(output_dir), [(5, 24, 2, 12.0, None)])


def test_sql_resolves_table_names(data, capsys):
    statement = (
        "SELECT station_name FROM temperature_readings JOIN stations USING (station)"
    )
    assert main(["sql", statement, "--data", data]) == 0
    assert "Made-up Hill" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_output(spark, data, tmp_path):
    command = ["run", "warm_spells", "--data", data, "--output", str(tmp_path / "out")]
    assert main([*command, "--set", "min_days=2"]) == 0
    expected_row = (1, day("2013-07-01"), day("2013-07-02"), 2, 12.0)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [expected_row])
    assert main(command) == 1


@pytest.mark.parametrize(
    ("table", "fit", "apply", "outcome"),
    [
        (
            "signed_points",
            ["svm_fit", "width=1"],
            ["svm_predict", "weights={}"],
            "prediction",
        ),
        (
            "cluster_points",
            ["kmeans_fit", "width=2"],
            ["kmeans_assign", "centres={}"],
            "cluster",
        ),
        (
            "cluster_points",
            ["gmm_fit", "width=2", "k=2"],
            ["gmm_responsibilities", "model={}"],
            "if(responsibility > 0.5, component, 1 - component)",
        ),
        (
            "point_lines",
            ["classify_point_files"],
            ["classify_point_files", "weights={}/weights"],
            "prediction",
        ),
    ],
)
def test_run_fits_saves_and_applies_model_from_text_input(
    spark, tmp_path, monkeypatch, table, fit, apply, outcome
):
    def run_job(input_text, job, *params, output_args=()):
        (tmp_path / job).write_text(input_text)
        options = [
            arg
            for param in params
            for arg in ("--set", param.format(tmp_path / "model"))
        ]
        assert (
            main(
                [
                    "run",
                    job,
                    "--table",
                    f"{table}={tmp_path / job}",
                    *options,
                    *output_args,
                ]
            )
            == 0
        )

    shown_dfs = []
    monkeypatch.setattr(
        type(spark.range(0)), "show", lambda df, *_, **__: shown_dfs.append(df)
    )
    run_job(
        "1;30\n1;31\n-1;-30\n-1;-32\n",
        *fit,
        output_args=["--output", str(tmp_path / "model")],
    )
    run_job("-1;-31\n1;29\n1;33\n", *apply)
    predictions = dict(
        shown_dfs[-1].selectExpr(shown_dfs[-1].columns[0], outcome).collect()
    )
    assert predictions[1] != predictions[2] == predictions[3]


def test_classify_single_example_with_text_training_file(spark, tmp_path, capsys):
    (tmp_path / "data").write_text("fog hill 1\nfog lake 0\nsun hill 1\n")
    training_args = ["--table", f"category_examples={tmp_path / 'data'}"]
    assert main(["classify", "naive_bayes", "fog;hill", *training_args]) == 0
    assert "|naive_bayes|fog;hill|1|1.0|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["classify", "naive_bayes", "fog", *training_args]) == 1

import pytest

from rentyield.cli import get_jobs, main
from rentyield.sources.store import read_published
from tests.support import assert_same_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_jobs())


def test_options_are_passed_to_the_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        block_values=[
            {"block_id": 7, "m2017_04": 50.0, "m2017_05": 100.0, "m2017_06": 110.0}
        ],
    )
    options = [
        "--as-of",
        "2017-07",
        "--window-starts",
        "2017-04",
        "2017-05",
        "--result-table",
        f"{tmp_path}/result",
    ]
    main(["growth_window_sensitivity", "--data-dir", data_dir, *options])
    assert "current_value" in capsys.readouterr().out
    assert_same_rows(
        read_published(spark, f"{tmp_path}/result"),
        [(7, "2017-04", 2, 0.55, 170.5), (7, "2017-05", 1, 0.1, 121)],
    )

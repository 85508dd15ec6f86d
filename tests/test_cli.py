import pytest

from perivox import cli


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--max-distance-nm" in capsys.readouterr().out


def test_unknown_model_exits_with_one_line_error(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["predict_label", awkward_dir, "--model-name", "missing"])
    assert exc_info.value.code == 2
    assert capsys.readouterr().err == "perivox: there is no model named 'missing'\n"

"""The command-line runner finds every plan and refuses unknown ones."""

from __future__ import annotations

from shopmart.__main__ import main


def test_list_and_bad_arguments(capsys):
    assert main(["list"]) == 0
    assert "kpi_headline" in capsys.readouterr().out
    assert main(["no_such_plan", "/nowhere"]) == 2
    assert main(["kpi_headline"]) == 2


def test_a_failed_check_gives_a_failed_exit(spark, odd_dir, capsys):
    assert main(["suite_sources", odd_dir]) == 1
    assert main(["suite_post_load", odd_dir]) == 0

import inspect

import pytest

from scaletrend import cli
from scaletrend.jobs.daily import cached_daily_table
from tests.builders import CLOCK, entry, to_sorted_tuples


@pytest.mark.parametrize(
    "function", cli.COMMANDS, ids=lambda function: function.__name__
)
def test_every_required_parameter_has_an_option(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([function.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    flag_overrides = {"spark": "help", "clock": "now", "options": "checkpoint"}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is parameter.empty:
            assert (
                "--"
                + flag_overrides.get(name, name.removesuffix("_path").replace("_", "-"))
                in usage
            )


def test_query_uses_clock_from_now_option(spark, awkward_dir, site):
    now_args = ["--now", CLOCK.now.isoformat()]
    cli.main(
        [
            "query",
            "--name",
            "sync_windows",
            "--data-dir",
            awkward_dir,
            "--output",
            site.path("result"),
            *now_args,
        ]
    )
    assert set(
        to_sorted_tuples(spark.read.parquet(site.path("result")), "end_epoch")
    ) == {(CLOCK.now.timestamp(),)}

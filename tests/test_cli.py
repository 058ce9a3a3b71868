import pytest

from staywise import cli


def test_every_job_has_a_command_with_help(capsys):
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
    assert "--ensemble-scale" in capsys.readouterr().out

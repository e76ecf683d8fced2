import json

import pytest

from keepstep import GAME
from keepstep.cli import COMMANDS, main
from tests.source import FakeSource
from tests.support import write_input_tables


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["somewhere", command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_stages_new_provider_with_layout_file(warehouse, tmp_path):
    FakeSource(tmp_path).pull(
        "first", ['{"ticket": {"no": 7}, "stake": 12345678901234.5678}']
    )
    feed_config = {
        "config_id": 2,
        "brand_key": "acme",
        "source_entity": "gameTx",
        "adapter": "tickets",
    }
    write_input_tables(tmp_path, api_pull_config=[feed_config])
    layout = {
        "name": "tickets",
        "kind": "game_tx",
        "members": {"external_id": "ticket.no", "bet_amount": "stake"},
    }
    (tmp_path / "tickets.json").write_text(json.dumps(layout))

    main(
        [
            "--layout",
            str(tmp_path / "tickets.json"),
            str(tmp_path),
            "stage",
            "--kinds",
            "game_tx",
        ]
    )
    (row,) = warehouse.read(GAME.staging).collect()
    assert (row.external_id, str(row.bet_amount), row.game_name) == (
        "7",
        "12345678901234.5678",
        None,
    )


def test_sql_command_shows_deletes_skipped_by_sync(spark, tmp_path, capsys):
    source = FakeSource(tmp_path)
    source.pull("first", "AB")
    source.pull("second", "A")
    main([str(tmp_path), "sync", "--kinds", "game_tx", "--no-deletes"])
    statement = """SELECT concat(is_source_deleted, ' since ', (SELECT max(skip_reason) FROM delete_audit))
        FROM final_game_tx WHERE business_key = make_business_key(array('Acme', NULL, 'B'))"""
    main([str(tmp_path), "sql", "--statement", statement])
    assert "false since deletes_not_allowed" in capsys.readouterr().out


def test_query_command_prints_results(spark, tmp_path, capsys):
    FakeSource(tmp_path).pull("the-only-batch", "A")
    main([str(tmp_path), "query", "--name", "latest_batches"])
    assert "the-only-batch" in capsys.readouterr().out

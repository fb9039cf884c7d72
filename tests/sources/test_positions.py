import pytest
from lakeloom.sources.positions import LoadPosition, LoadPositionTable
from tests.support import at, collect_rows, table

FIRST, SECOND, THIRD = (at(f"2024-06-0{day} 00:00:00.000001") for day in (1, 2, 3))
LOAD_TIME = at("2024-06-11 00:00:00")


def test_load_position_never_decreases():
    position = LoadPosition("log", "id", "seen").advanced(FIRST, 5, SECOND)
    assert position.advanced(SECOND, 0, None).position_after == SECOND
    assert position.advanced(SECOND, 1, FIRST).position_after == SECOND
    assert position.covers(FIRST) and not position.covers(SECOND)


def test_restart_preserves_ids_and_saved_positions(spark, tmp_path):
    positions = LoadPositionTable(spark, str(tmp_path))
    positions.start({"log": "seen"})
    saved_position = positions.get("log").advanced(LOAD_TIME, 4, THIRD)
    positions.save(saved_position)
    positions.start({"log": "seen", "details": None})

    assert positions.get("log") == saved_position
    assert positions.get("details").id != saved_position.id
    assert collect_rows(positions.history(), "table_name", "rows_extracted") == [
        ("log", 4)
    ]
    with pytest.raises(KeyError):
        positions.get("unknown")

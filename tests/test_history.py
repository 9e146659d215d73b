"""Tests that history features are built without broadcasting the readouts."""

from brakesight.plans import features


def test_readouts_are_not_broadcast_despite_small_size_estimate(spark, awkward, capsys):
    features.build_truck_history_features(spark, awkward).explain()
    assert "Broadcast" not in capsys.readouterr().out

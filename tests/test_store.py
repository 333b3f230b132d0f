"""Stage tables and keyed tables whose writers stop half-way."""

import pytest
from reviewlab.sources.store import StageStore, Versions


def _stop(*_):
    raise RuntimeError("stopped")


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path, monkeypatch):
    store = StageStore(spark, "tables", str(tmp_path))
    first = store.write(spark.range(3), "numbers")
    with monkeypatch.context() as m:
        m.setattr(Versions, "publish", _stop)
        with pytest.raises(RuntimeError):
            store.write(spark.range(9), "numbers")
    assert store.read("numbers").count() == 3
    store.write(spark.range(5), "numbers")
    assert (first.count(), store.read("numbers").count()) == (3, 5)
    with pytest.raises(FileNotFoundError):
        store.read("letters")


def test_versions_are_found_by_tag(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    folders = [versions.new_folder(tag) for tag in ("a", "b", "a")]
    assert versions.current() is None
    for folder in folders:
        versions.publish(folder)
    assert versions.published() == folders
    assert (versions.current("b"), versions.current("a"), versions.current("c")) == (folders[1], folders[2], None)

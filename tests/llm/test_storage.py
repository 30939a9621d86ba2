"""Tests that paths resolve to the same location in Python tasks and in Spark."""

from __future__ import annotations

import pytest

from footfall.llm.storage import (
    create_output_folder,
    open_file,
    atomic_write,
    resolve_shared_path,
)


def test_path_without_scheme_uses_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://store/")
    session.conf.set("fs.viewfs.mounttable.store.link./data", tmp_path.as_uri())
    assert create_output_folder(session, "/data/shards") == "viewfs://store/data/shards"
    assert (tmp_path / "shards").is_dir()


def test_relative_path_resolves_to_absolute_uri(spark):
    path = resolve_shared_path(spark, "some/shards")
    assert path.startswith("file:/") and path.endswith("/some/shards")
    assert resolve_shared_path(spark, path) == path


def test_handles_special_characters_in_path_and_rejects_non_empty_folder(
    spark, tmp_path
):
    folder = create_output_folder(spark, str(tmp_path / "ten % of é"))
    with atomic_write(f"{folder}/note.txt") as file:
        file.write(b"whole")
    with open_file(f"{folder}/note.txt") as file:
        assert file.read() == b"whole"
    assert spark.read.text(folder).collect() == [("whole",)]
    with pytest.raises(FileExistsError):
        create_output_folder(spark, folder)

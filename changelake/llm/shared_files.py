"""Binary files that tasks write and read in a store every executor shares."""

from __future__ import annotations

import uuid

import pyarrow.fs as fs


def create(folder: str, name: str):
    """``(path, stream)`` of a new file.

    The name is unique to the task attempt: a repeated or speculative attempt
    never touches another's file, and readers follow the paths that successful
    attempts report.
    """
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(place)


def open_file(path: str):
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)

"""Factories for synthetic input rows, with defaults for required columns."""

from tests.support import at


def review(dsr_id, **columns) -> dict:
    return {
        "dsr_id": dsr_id,
        "model_id": 10,
        "dsr_title": "Title",
        "is_active": "1",
    } | columns


def association(link_id, dsr_id, **columns) -> dict:
    return {"id": link_id, "dsr_id": dsr_id, "model_id": 10, "is_active": "1"} | columns


def item(kind, item_id, **columns) -> dict:
    return {"kind": kind, "item_id": item_id} | columns


def record(record_id, dsr_id, **columns) -> dict:
    metadata = {"record_id": record_id, "received_at": at("2024-01-01")}
    return metadata | review(dsr_id, model_id="10") | columns


def person(name) -> dict:
    return {
        "first_name": name,
        "last_name": "Example",
        "email_id": "someone@example.com",
    }


def release_file(file_id, prefix, *first_names, fails=False, **columns) -> dict:
    return {
        "file_id": file_id,
        "target_id": 1,
        "folder": "version-1.0.0",
        "file_name": f"{prefix}-file{file_id}.sql",
        "arrived_at": at("2024-01-01"),
        "batch_rows": [person(name) for name in first_names],
        "output_lines": ["Msg 1", "it's broken"] if fails else [],
    } | columns


def target(target_id=1, **columns) -> dict:
    return {"target_id": target_id, "requested_version": "1.0.0"} | columns

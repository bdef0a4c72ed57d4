"""Row-by-row reference implementations of the classification jobs in plain Python."""

from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.support import pictures
from tests.support.tables import records

RUN_TIME = datetime(2025, 3, 1)


def checkpoint(data_dir, name="live"):
    return next(
        row
        for row in records(data_dir, "model_checkpoints")
        if row.checkpoint_name == name
    )


def load_decodable_urls(data_dir, broken_server=None):
    bodies = [
        row for row in records(data_dir, "url_bodies") if row.server != broken_server
    ]
    return {
        row.url: row.content
        for row in bodies
        if pictures.decode(row.content) is not None
    }


def load_decodable_files(data_dir):
    files = records(data_dir, "image_files")
    return {
        row.file_name: row.content
        for row in files
        if pictures.decode(row.content) is not None
    }


def load_manifest_images(data_dir, manifest, labelled=False):
    """Return (manifest line, image content) pairs for the decodable images, ordered by line ID."""
    files = load_decodable_files(data_dir)
    lines = [row for row in records(data_dir, "manifests") if row.manifest == manifest]
    lines = [
        row
        for row in lines
        if row.head_serial_num is not None and (not labelled or row.label in (0, 1))
    ]
    lines.sort(key=lambda row: row.line_id)
    return [
        (row, files[f"{row.head_serial_num}.png"])
        for row in lines
        if f"{row.head_serial_num}.png" in files
    ]


def stored_results(data_dir):
    return {row.hd_num: row for row in records(data_dir, "stored_results")}


def get_candidate_rows(data_dir, stored, is_listed=None):
    update_dates = [
        row.last_update_date for row in stored.values() if row.last_update_date
    ]

    def is_recent(row):
        return not update_dates or (
            row.peg_sem_date is not None
            and row.peg_sem_date > max(update_dates) - timedelta(days=365)
        )

    classified_serials = {
        serial for serial, row in stored.items() if row.peg_class is not None
    }
    rows = [
        row
        for row in records(data_dir, "source_images")
        if row.head_serial_num and row.peg_from_core_url_bb
    ]
    rows = [
        row
        for row in rows
        if row.head_serial_num not in classified_serials
        and (is_listed or is_recent)(row)
    ]
    return sorted(
        rows,
        key=lambda row: (row.peg_sem_date or datetime.min, row.peg_from_core_url_bb),
    )


def pending(data_dir, stored, is_listed=None):
    return list(
        {
            row.head_serial_num: row
            for row in get_candidate_rows(data_dir, stored, is_listed)
        }.values()
    )


def expected_batch_results(
    data_dir, stored, is_listed=None, run_time=RUN_TIME, broken_server=None
):
    """Return the rows a batch run should write, keyed by serial number."""
    content_by_url = load_decodable_urls(data_dir, broken_server)
    valid_rows = [
        row
        for row in pending(data_dir, stored, is_listed)
        if row.peg_from_core_url_bb in content_by_url
    ]
    return _classify_rows(data_dir, valid_rows, content_by_url, stored, run_time)


def expected_stream_results(data_dir, stored):
    """Return the rows the stream should have written after processing all input, keyed by serial number."""
    content_by_url = load_decodable_urls(data_dir)
    valid_rows = [
        row
        for row in get_candidate_rows(data_dir, stored)
        if row.peg_from_core_url_bb in content_by_url
    ]
    earliest_last = sorted(
        valid_rows, key=lambda row: row.insert_date or datetime.max, reverse=True
    )
    return _classify_rows(data_dir, earliest_last, content_by_url, stored, RUN_TIME)


def results_to_tuples(results):
    return [tuple(vars(row).values()) for row in results.values()]


def _classify_rows(data_dir, rows, content_by_url, stored, run_time):
    results = {}
    for row in rows:
        serial = row.head_serial_num
        url = row.peg_from_core_url_bb
        p_intact, p_deformed, peg_class = pictures.predict_from_logits(
            pictures.logits(content_by_url[url], checkpoint(data_dir))
        )
        results[serial] = SimpleNamespace(
            hd_num=serial,
            peg_sem_date=row.peg_sem_date
            or (stored[serial].peg_sem_date if serial in stored else None),
            input_links=url,
            wafercode=serial[1:3],
            wafer_substrate_lot_id=serial[1:6],
            last_update_date=run_time,
            probability_deformation=p_deformed,
            probability_intact=p_intact,
            peg_class=peg_class,
        )
    return results

"""A small synthetic dataset covering all tables, in which nearly every row is an edge case."""

from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq

from tests.support.pictures import encode, random_image
from tests.support.tables import make_arrow_table
from waferlens import schemas
from waferlens.functions import drive_codes

LAST_UPDATE = datetime(2025, 2, 20, 10)
CUTOFF = LAST_UPDATE - timedelta(days=365)
OLD = datetime(2023, 5, 1, 8)
ONE_SECOND = timedelta(seconds=1)
ERROR_PAGE = b"<html>Service unavailable</html>"


def january_day(day):
    return datetime(2025, 1, day, 12)


def link(name):
    return f"https://pictures.example/{name}.png"


SOURCE_IMAGES = [
    *[("HK7001NEW", link("rgb"), january_day(1), "K7", january_day(1))] * 3,
    ("HK7001NEW ", link("rgb"), january_day(1), "K7 ", january_day(3)),
    ("hk7001new", link("rgb"), january_day(1), "k7", None),
    ("HK7002JUDGED", link("grey"), january_day(2), "K7", january_day(2)),
    ("HK7002JUDGED", link("rgba"), january_day(4), "K7", january_day(4)),
    ("HB2003NOCLASS", link("rgba"), january_day(2), "B2", january_day(3)),
    ("HB2004TWO", link("grey"), january_day(2), "B2", january_day(2)),
    ("HB2004TWO", link("dot"), january_day(5), "ZZ", january_day(6) + ONE_SECOND),
    ("HB2004TWO", None, january_day(9), "B2", january_day(9)),
    ("HC3005TIE", link("grey"), january_day(2), "C3", january_day(2)),
    ("HC3005TIE", link("rgb"), january_day(2), "C3", january_day(2)),
    ("HC3005TIE", link("rgba"), None, "C3", january_day(1)),
    ("HC3006NEWESTBAD", link("rgb"), january_day(1), None, january_day(7)),
    ("HC3006NEWESTBAD", link("cut"), january_day(2), None, january_day(2)),
    ("HD4007ATCUTOFF", link("rgb"), CUTOFF, "D4", january_day(1)),
    ("HD4008AFTERCUTOFF", link("dot"), CUTOFF + ONE_SECOND, "D4", january_day(1)),
    ("HD4009ATUPDATE", link("dot"), LAST_UPDATE, "", LAST_UPDATE),
    ("0070100", link("grey"), OLD, "07", OLD),
    ("0070100-1", link("rgba"), None, "07", None),
    ("HE5011GONE", link("gone"), january_day(1), "E5", january_day(1)),
    ("HE5012BROKEN", link("broken"), january_day(1), "E5", january_day(1)),
    ("HE5013PAGE", link("page"), january_day(1), "E5", january_day(1)),
    ("HE5014EMPTY", link("empty"), january_day(1), "E5", january_day(1)),
    ("HE5015BLANK", " ", january_day(1), "K7", january_day(1)),
    *[("HF6016NOLINK", None, None, "F6", january_day(1))] * 2,
    ("HF6017NOLINK", "", january_day(1), "K7", january_day(1)),
    ("H", link("x" * 1900), january_day(1), None, january_day(1)),
    (
        "H\U0001f600é'\"x",
        link("prüfung"),
        january_day(1).replace(microsecond=120),
        "K7",
        january_day(1),
    ),
    (
        "H\U0001f600é'\"x",
        link("pr\U0001f600"),
        january_day(1).replace(microsecond=120),
        "K7",
        january_day(1),
    ),
    ("", link("rgb"), january_day(1), "K7", january_day(1)),
    (None, link("rgb"), LAST_UPDATE + ONE_SECOND, "K7", january_day(1)),
    (None, None, None, None, None),
]
STORED_RESULTS = [
    (
        "HK7002JUDGED",
        january_day(2),
        link("grey"),
        "K7",
        "K7002",
        LAST_UPDATE,
        0.9,
        0.1,
        0,
    ),
    ("HB2003NOCLASS", OLD, None, "XX", None, None, 0.5, 0.5, None),
    ("0070100-1", OLD, link("gone"), "07", "07010", OLD, None, None, None),
    ("HF6017NOLINK", None, None, None, None, OLD, nan, nan, 1),
    (
        "HG7018RETIRED",
        january_day(1),
        link("rgb"),
        "B2",
        "G7018",
        january_day(1),
        0.25,
        0.75,
        1,
    ),
    (
        "HG7018RETIRED ",
        january_day(1),
        link("cut"),
        "B2 ",
        "G7018",
        january_day(1),
        0.75,
        0.25,
        7,
    ),
    ("A", None, link("rgb"), "k7", None, january_day(1), None, None, 0),
]
URL_BODIES = [
    (link("rgb"), "sem01", encode(random_image(1))),
    (link("grey"), "sem01", encode(random_image(2, 230, 7, 1))),
    (link("rgba"), "sem00", encode(random_image(3, 5, 300, 4))),
    (link("dot"), "sem00", encode(random_image(4, 1, 1))),
    (link("x" * 1900), "sem02", encode(random_image(5))),
    (link("prüfung"), "sem02", encode(random_image(6))),
    (link("pr\U0001f600"), "sem02", encode(random_image(7))),
    (link("unasked"), "sem02", encode(random_image(8))),
    (link("cut"), "sem01", encode(random_image(9))[:-1]),
    (link("broken"), "sem01", None),
    (link("page"), "sem01", ERROR_PAGE),
    (link("empty"), "sem01", b""),
]
IMAGE_FILES = [
    ("A.png", encode(random_image(11))),
    ("A-1.png", encode(random_image(12, channels=1))),
    ("007.png", encode(random_image(13, 240, 3, 4))),
    ('_B, "x" [1]*%20:.png', encode(random_image(14, 1, 1))),
    ("\U0001f600.png", encode(random_image(15))),
    ("Ａ.png", encode(random_image(16))),
    ("../outside.png", encode(random_image(17))),
    (".png", encode(random_image(18))),
    ("UPPER.PNG", encode(random_image(19))),
    ("HALF.png.tmp", encode(random_image(20))),
    ("CUT.png", encode(random_image(21))[:60]),
    ("EMPTY.png", b""),
    ("PAGE.png", ERROR_PAGE),
]
_MANIFEST_LINES = {
    "train": [
        ("A", 0),
        ("A", 0),
        ("A", 1),
        ("A-1", 1),
        ("007", None),
        ("CUT", 9),
        (" A ", 0),
        (None, 1),
        ("", 1),
    ],
    "val": [
        ("007", 1),
        ('_B, "x" [1]*%20:', 0),
        ("\U0001f600", 2),
        ("UPPER", 0),
        ("EMPTY", 1),
        ("A", 1),
    ],
    "test": [
        ("A", None),
        ("A", 1),
        ("../outside", None),
        ("PAGE", None),
        ("a", None),
        ("two\nlines", None),
    ],
    "recheck": [
        (serial, None)
        for serial in ("0070100", "0070100", "0070100-1", "HK7002JUDGED", "  ", None)
    ],
    "odd/name=1 +é\0": [("HEAD_SERIAL_NUM", None), ("#1\\", None)],
}
MANIFESTS = [
    (line_index * 10**12 - 7 * manifest_index, manifest, *line)
    for manifest_index, (manifest, lines) in enumerate(_MANIFEST_LINES.items())
    for line_index, line in enumerate(lines)
]
MODEL_CHECKPOINTS = [
    (
        name,
        epoch,
        *np.random.default_rng(epoch).normal(0, 0.05, (2, 588)).tolist(),
        0.1,
        -0.2,
    )
    for epoch, name in enumerate(["early", "previous", "live"])
]
_LOGITS = [
    [0.0, 2.0],
    [1.5, -1.0],
    [1000.0, 1000.0],
    [-3e30, 3e30],
    [nan, 0.0],
    [0.0, inf],
    [1.0],
    None,
    [None, 1.0],
]
LOGGED_SCORES = [
    *[
        ("long", epoch, "val", 3 * i, f"H{i}", i % 2, _LOGITS[i % 3])
        for epoch in (0, 1)
        for i in range(131)
    ],
    *[("full", 0, "train", -i * 10**15, None, 1, _LOGITS[i % 2]) for i in range(128)],
    *[
        ("odd", 4, "val", i, None, [0, 1, None, 2][i % 4], _LOGITS[i % 9])
        for i in range(36)
    ]
    * 2,
    ("never right", 0, "val", 0, "A", 0, [0.0, 2.0]),
    ("never right", 1, "val", 0, "A", 0, [0.0, 1.0, 2.0]),
    ("score-1", 0, "test", 9, "HK7002JUDGED", None, [2.0, 0.0]),
    ("score-2", 0, "test", 1, "HK7002JUDGED", None, [0.0, 2.0]),
    ("score-1", 0, "test", 1, "0070100-1", None, [0.0, 2.0]),
    ("score-1", 0, "test", 2, "0070100-1", None, None),
    ("score-1", 0, "test", 3, "HK7001NEW", None, [nan, 1.0]),
    ("score-1", 0, "test", 4, "HF6016NOLINK", None, [0.0, 2.0]),
    ("score-1", 0, "test", 5, "", None, [0.0, 2.0]),
]
_TRAINING_RUNS = {
    "rising": [(epoch, float(epoch), epoch / 20) for epoch in range(12)],
    "tie resets": [
        (epoch, loss, 0.5)
        for epoch, loss in enumerate([1.0, 2, 3, 4, 5, 5, 6, 7, 8, 9])
    ],
    "gaps": [
        (epoch**9, float(epoch), [0.6, 0.6, 0.8][epoch % 3]) for epoch in range(10)
    ],
    "missing": [
        (epoch, [nan, 1.0, 2.0, None][epoch % 4], [0.9, nan, None][epoch % 3])
        for epoch in range(12)
    ],
    "ends in nan": [
        (epoch, float(epoch) if epoch < 7 else nan, 0.0) for epoch in range(9)
    ],
    "single": [(2**31 - 1, None, None)],
}
TRAINING_HISTORY = [
    (run, epoch, loss, 0.5, loss, accuracy)
    for run, epochs in _TRAINING_RUNS.items()
    for epoch, loss, accuracy in epochs[::-1] + epochs[3:5]
]
MEASUREMENTS = [
    ("G1", "D1", 0, OLD, OLD, 1.0, "old"),
    ("G1", "D1", 1, None, None, nan, None),
    ("G1", "D1 ", 0, OLD, datetime(2024, 1, 1), 1234.5, "None"),
    (
        "G1",
        "D2",
        0,
        OLD,
        datetime(2024, 1, 1) - ONE_SECOND,
        1245.0,
        'it\'s "fine"\nreally 再測定 ',
    ),
    (
        "G2",
        "D1",
        0,
        january_day(1).replace(microsecond=120000),
        january_day(1),
        2.675,
        "n" * 4000,
    ),
    *[
        ("G2", "D2", i, OLD, january_day(1), reading, "")
        for i, reading in enumerate([0.0, -5.0, 10.0, 1e-7, 9.996e20])
    ],
    ("G3", "D9", 0, OLD, january_day(1), None, "nan"),
]
MEASUREMENT_FEED = [
    (1, "G1", "D1", 0, january_day(2), january_day(2), 2.0, "first"),
    (3, "G1", "D1", 0, january_day(3), OLD - ONE_SECOND, nan, None),
    (2, "G1", "D1", 0, january_day(4), None, None, ""),
    (1, "G1", "D1", 0, january_day(2), january_day(2), 2.0, "first"),
    (4, "G1", "D1", 1, january_day(2), january_day(2), None, None),
    (6, "G9", "D1", 0, january_day(5), january_day(5), 6.0, None),
    (5, "G9", "D1", 0, None, None, 5.0, "inserted '; --"),
    (7, "g1", "D1", 0, january_day(2), january_day(2), nan, "m" * 4000),
    (8, "G1", "D2 ", 0, january_day(2), january_day(2), 8.0, "padded "),
    *[(9, "G2", "D1", 0, january_day(2), january_day(2), 9.0, None)] * 2,
    (10, "G3", "D1", 0, january_day(2), january_day(2), 10.0, None),
    *[(11, None, "D1", 0, january_day(2), january_day(2), 11.0, None)] * 2,
    (12, None, "D1", 0, january_day(2), january_day(2), 12.0, None),
    (13, "G1", "D1", None, january_day(2), january_day(2), 13.0, None),
]
_DRIVE_TEST_COLUMN_VALUES = [
    ["G1", "G2", None],
    ["D1", "D2", "D1", None, "D2"],
    ["qP", "qE", "E", "G", "e", " E", None],
    [
        *[f"XXXXXXX{code}XXXXH_B1" for code in "0123456789"],
        "\U0001f600XXXXXX6XXXXHCB",
        "XXXXXXX3",
        "short",
        "",
        None,
    ],
    [*"0123456789", " 1", "11", None],
    [
        *drive_codes.SPEC_OVERRIDES,
        "AP3.4_B2_ER14_HC",
        *drive_codes.VERSION_LIMITS,
        "ap3.2_B1",
        "_AP3.2",
        None,
    ],
    [19, 20, None, -1],
    [*drive_codes.DESIGN_BETAS, "PHX9.1", "fdr31.4", None],
    [
        *[
            "2024-02-29",
            "2024-02-29 23:59:59",
            "2023-02-29",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            None,
        ],
        *[
            "2024-1-1",
            " 2024-01-01",
            "2024-01-01\n",
            "2024-01-01T10:00:00",
            "0000-01-01",
            "1582-10-10",
            "",
        ],
    ],
    ["cycle", "summary", "squeeze", "error_rate", "Cycle", None, "cycle"],
    ["oven", "oven", "", None],
    [
        "RELI",
        "reli",
        "Reli_Old",
        "OC",
        "oc",
        "lab",
        None,
        "RELI",
        "RELI",
        "RELI",
        " RELI",
    ],
]
DRIVE_TESTS = list(zip(range(500), *map(cycle, _DRIVE_TEST_COLUMN_VALUES)))
LOG_FILES = [
    ("/logs/reli/oven/G1-D1/output-combine/G1-D1-03.csv", 0, False),
    ("/logs/reli/oven/G1-D1/output-combine/G1-D1-13.csv", None, True),
    ("/logs/reli/oven/G1-D1/output-combine/G1-D1-07.csv.gz", 10, False),
    ("/logs/reli/oven/G1-D1/output_combine/G1-D1-10.csv", 10, False),
    ("/logs/main/oven/G2-D2/output-combine/G2-D2-03.csv", 2**40, False),
]

TABLES = {
    "source_images": SOURCE_IMAGES,
    "stored_results": STORED_RESULTS,
    "url_bodies": URL_BODIES,
    "image_files": IMAGE_FILES,
    "manifests": MANIFESTS,
    "model_checkpoints": MODEL_CHECKPOINTS,
    "logged_scores": LOGGED_SCORES,
    "training_history": TRAINING_HISTORY,
    "measurements": MEASUREMENTS,
    "measurement_feed": MEASUREMENT_FEED,
    "drive_tests": DRIVE_TESTS,
    "log_files": LOG_FILES,
}


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

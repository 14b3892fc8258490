"""Small input tables covering the data quality issues that the jobs must handle.

All data, including the malformed CSV text, is synthetic.
"""

import math
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from ripplewatch.schema import DESIGN_DEFAULTS, READING_COLUMNS
from ripplewatch.sources.captures import CAPTURE_HEADER
from tests.helpers import write_table

MODEL_TABLES = ("model_scaler", "model_nodes", "model_detector")

# This local time does not exist in New York: it falls in the daylight saving time gap.
START = datetime(2025, 3, 9, 2, 30, 59)
INVALID_VALUES = (None, math.nan, math.inf, -math.inf)
LABELS = (
    "Healthy",
    "Capacitor_Degradation",
    "Overheat",
    " healthy ",
    'a, "quoted" \\ label',
    "two\nlines\r\nand\rmore",
    "\uff5e wide",
    "\U0001f525 hot",
    "",
    None,
)


def _make_readings(
    rng: Random, n_rows: int, wear: float = 0.0, heat: float = 0.0
) -> list[dict]:
    """Generate readings with load steps, clock resets, a stuck sensor and some invalid values."""
    rows = []
    for i in range(n_rows):
        load = 6.0 if i // 25 % 2 else 1.2
        aging_factor = 1 + wear * i / n_rows
        row = {
            "elapsed_s": (i % 70 + 1) / 100,
            "v_in": rng.uniform(23, 25),
            "v_out": rng.gauss(12 - 0.06 * load, 0.005),
            "i_load": rng.gauss(load, 0.01),
            "v_ripple_pkpk": (
                0.0325 if 40 <= i < 64 else rng.gauss(0.032 * aging_factor, 0.0015)
            ),
            "temp_heatsink": round(
                rng.gauss(29 + heat * abs(math.sin(i / 40)), 0.3), 1
            ),
            "esr_internal_truth": 0.05 * aging_factor,
            "r_ds_internal_truth": 0.02,
        }
        if rng.random() < 0.06:
            row[rng.choice(READING_COLUMNS)] = rng.choice(INVALID_VALUES)
        if 130 <= i < 175:
            row["elapsed_s"] = None
        if 200 <= i < 225:
            row["v_out"] = row["temp_heatsink"] = None
        rows.append(row)
    return rows


def _make_telemetry(rng: Random) -> list[dict]:
    series_by_device = {
        7: (range(-50, 350), _make_readings(rng, 400, wear=3, heat=70)),
        -2: (range(0, 60 * 10**15, 10**15), _make_readings(rng, 60, wear=4)),
        3: ([*range(30), *range(35, 85)], _make_readings(rng, 80)),
        4: (range(10), _make_readings(rng, 10)),
        5: (range(1), _make_readings(rng, 1)),
        6: (range(45), _make_readings(rng, 45, heat=90)),
    }
    series_by_device[3][1][20].update(v_in=0.0, v_out=0.0, i_load=0.0)
    series_by_device[3][1][33].update(v_out=-1e-6, i_load=1.0)
    series_by_device[4][1][-1].update(
        v_out=-0.001, i_load=0.125, temp_heatsink=math.nan
    )
    series_by_device[6][1][12].update(
        v_in=5.0, esr_internal_truth=None, r_ds_internal_truth=0.09
    )

    deliveries = []
    for device_id, (seqs, rows) in series_by_device.items():
        for i, (seq, row) in enumerate(zip(seqs, rows, strict=True)):
            sampled_at = None if i < 4 else START + timedelta(milliseconds=30 * i)
            duty_cycle = rng.choice((0.5, 0.48, math.nan)) if device_id == 7 else None
            sample = {
                **row,
                "device_id": device_id,
                "seq": seq,
                "sampled_at": sampled_at,
                "duty_cycle": duty_cycle,
            }
            arrival_time = i / len(rows) + (
                rng.random() / 2 if rng.random() < 0.04 else 0
            )
            deliveries.append((arrival_time, sample))
            if rng.random() < 0.08:
                overrides = rng.choice(
                    ({}, {"v_out": 11.0}, {"i_load": None}, {"v_in": 1.0})
                )
                deliveries.append((arrival_time + rng.random(), sample | overrides))
            if (device_id, i) == (7, 100):
                deliveries += [
                    (arrival_time + rng.random(), sample) for _ in range(300)
                ]
    deliveries.sort(key=lambda delivery: delivery[0])
    return [
        {
            **sample,
            "ingest_id": 3 * i**5,
            # Simulate receiver clock skew, so received_at dates do not follow ingest_id order.
            "received_at": START
            + timedelta(days=int(2.5 * min(arrival_time, 1)) ^ (i % 23 == 0)),
        }
        for i, (arrival_time, sample) in enumerate(deliveries)
    ]


def _make_devices() -> list[dict]:
    return [
        {
            **DESIGN_DEFAULTS,
            "device_id": 7,
            "site": "Ölby / North ",
            "r_c_esr_nominal": 0.04,
        },
        {
            "device_id": 3,
            "site": None,
            "f_sw": 0.0,
            "r_l_dcr": math.nan,
            "c_capacitance": -1.0,
        },
        {"device_id": 6, "site": "", "l_inductance": math.inf, "r_ds_on_nominal": 0.03},
        {"device_id": 99, "site": "Silent"},
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 20) + [rows[15]] * (len(rows) // 2)


def _make_bench_runs(rng: Random, labels: tuple, wear: float) -> list[dict]:
    rows = [
        {
            **row,
            "run_id": run_id,
            "seq": 2 * i,
            "fault_label": labels[(i // 13 + run_id) % len(labels)],
        }
        for run_id, n_rows in ((5, 180), (-1, 40), (2, 9), (3, 1), (8, 30))
        for i, row in enumerate(_make_readings(rng, n_rows, wear))
    ]
    return _with_duplicates(rng, rows)


def _make_life_samples(rng: Random) -> list[dict]:
    rows = []
    # life_id 7 and 3 share a start timestamp, and all start timestamps fall within one millisecond.
    life_specs = (
        (7, 260, 5),
        (3, 50, 5),
        (9, 41, 7),
        (1, 1, 8),
        (4, 30, 9),
        (6, 20, 10),
        (5, 60, 12),
    )
    for life_id, n_rows, start_offset_us in life_specs:
        for i, row in enumerate(_make_readings(rng, n_rows, wear=3)):
            ripple_override = (
                {"v_ripple_pkpk": {4: 0.03125, 6: None}[life_id]}
                if life_id in (4, 6)
                else {}
            )
            logged_at = START + timedelta(hours=i // 10, microseconds=start_offset_us)
            if i // 10 != 3 and i != 17:
                rows.append(
                    {
                        **row,
                        **ripple_override,
                        "life_id": life_id,
                        "cycle_id": i // 10,
                        "seq": i,
                    }
                )
                rows[-1]["logged_at"] = logged_at
    return _with_duplicates(rng, rows)


def _make_csv_files(rng: Random) -> list[dict]:
    def make_capture_csv(n_rows: int, line_ending: str = "\n") -> str:
        lines = (
            ",".join(
                "" if row[name] is None else repr(row[name]) for name in READING_COLUMNS
            )
            + ",Healthy"
            for row in _make_readings(rng, n_rows, wear=4)
        )
        return line_ending.join([CAPTURE_HEADER, *lines, ""])

    edge_case_lines = [
        "",
        "   ",
        CAPTURE_HEADER,
        "1,2,3",
        "1,2,3,4,5,6,7,8,label,extra",
        "1;2;3;4;5;6;7;8;x",
        "1e999,NaN,INF,-Inf,,-0.5E+2,007,1e-999, Überhitzt ",
        ",,,,,,,,",
        *(
            f"{number},2,3,4,5,6,7,8,x"
            for number in ("+1", "1.", ".5", " 1", "12V", "-nan", "1d", "\u0663")
        ),
        '1,2,3,4,5,6,7,8,"a\rb\u2028c"',
        "1,2,3,4,5,6,7,8,cut off\r",
    ]
    uploads = [
        (7, "a.csv", 1, make_capture_csv(150)),
        (7, "a.csv", 3, make_capture_csv(30, "\r\n")),
        (7, "a.csv", 2, make_capture_csv(40)),
        (7, "a.csv", 4, CAPTURE_HEADER.lower() + "\n1,2,3,4,5,6,7,8,x"),
        (7, "A.csv ", 1, make_capture_csv(12) + "\n".join(edge_case_lines)),
        (3, "b.csv", 1, make_capture_csv(15)),
        (3, "é.csv", 1, None),
        (3, "é.csv", 2, ""),
        (3, "c.csv", 1, "\ufeff" + make_capture_csv(3)),
        (3, "d.csv", 1, "\n" + make_capture_csv(3)),
        (3, "e.csv", 1, CAPTURE_HEADER + "\r"),
        (3, "b.csv", 1, CAPTURE_HEADER),
    ]
    return [
        {
            "file_id": i - 2,
            "device_id": device_id,
            "file_name": file_name,
            "uploaded_at": START + timedelta(days=day_offset),
            "csv_text": csv_text,
        }
        for i, (device_id, file_name, day_offset, csv_text) in enumerate(uploads)
    ]


def copy_models(source_dir: str | Path, target_dir: str | Path) -> None:
    for name in MODEL_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", f"{target_dir}/{name}.parquet")


def write_edge_case_tables(output_dir: Path, models_from: Path, seed: int = 1) -> None:
    rng = Random(seed)
    tables = {
        "telemetry": _make_telemetry(rng),
        "devices": _make_devices(),
        "healthy_runs": _make_bench_runs(rng, ("Healthy", None), wear=0),
        "fault_runs": _make_bench_runs(rng, LABELS, wear=3),
        "life_samples": _make_life_samples(rng),
        "csv_files": _make_csv_files(rng),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_table(output_dir, name, records)
    copy_models(models_from, output_dir)

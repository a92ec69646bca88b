"""Small synthetic input tables that cover edge cases for the tests."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from foldwright.sources.schemas import MEASURES, TABLES
from tests.support import encode_bmp

NAN = float("nan")
START = datetime(2025, 3, 3, tzinfo=timezone.utc)
SITES = [
    "arm",
    "Arm",
    "arm ",
    "",
    "nan",
    "épaule",
    "～",
    "\U0001f9b5",
    "it's",
    "a\\b",
    None,
]
SCORES = [0.0, 1.0, 0.5, 0.5, 0.85, 1e-300, None, NAN, -0.1, 1.5]


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_lesion(rng: random.Random, image_id: str) -> dict:
    """Generate a random lesion record. About a third of the records share one patient ID to simulate key skew."""
    edge_values = [None, NAN, 0.0, -0.0, -1.0, -99.0, 2.5]
    measures = {
        name: (
            rng.choice(edge_values)
            if rng.random() < 0.1
            else round(rng.uniform(0, 9), 2)
        )
        for name in MEASURES
    }
    return {
        "image_id": image_id,
        "patient_id": (
            "P_hot"
            if rng.random() < 1 / 3
            else rng.choice([None, *(f"P_{n}" for n in range(20))])
        ),
        "sex": rng.choice(["male", "female", "Male", "female ", "", None]),
        "anatom_site_general": rng.choice(SITES),
        "tbp_tile_type": None,
        "tbp_lv_location": rng.choice(["Back, high", "Shin L", "shin", None]),
        "tbp_lv_location_simple": rng.choice(["Back", "Leg"]),
        **measures,
        "tbp_lv_c": None,
        "attribution": rng.choice(
            ['The "Made-up" Clinic', "East, West", " padded ", "x" * 3000, None]
        ),
        "target": int(rng.random() < 0.04),
        "lesion_id": rng.choice([None, None, f"L_{image_id}"]),
        "iddx_full": rng.choice(SITES),
        "iddx_1": rng.choice(["Benign", "Indeterminate", "indeterminate", None]),
        "iddx_2": rng.choice([None, None, None, "biopsied"]),
    }


def to_csv_line(record: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [record.get(name) for name in TABLES["train_metadata"].names]
    )
    return buffer.getvalue()


def make_delivery(file_name: str, minutes: float, lines: list[str]) -> list[dict]:
    numbered = enumerate([",".join(TABLES["train_metadata"].names), *lines], start=1)
    return [
        {
            "file_name": file_name,
            "line_no": n,
            "line": line,
            "delivered_at": timestamp_at(minutes),
        }
        for n, line in numbered
    ]


def _make_images(image_ids: list[str]) -> list[dict]:
    rng = np.random.default_rng(len(image_ids))
    sizes = [(4, 4), (5, 7), (7, 5), (6, 9), (13, 4), (33, 41)]
    files = [
        encode_bmp(rng.integers(0, 256, (*sizes[n % len(sizes)], 3)))
        for n in range(len(image_ids))
    ]
    files[:7] = [
        None,
        b"",
        b"B",
        b"BM",
        b"GIF89a" + bytes(99),
        files[5][:-1],
        files[6] + b"trailing",
    ]
    return [
        {"image_id": image_id, "content": content}
        for image_id, content in zip(image_ids, files)
    ]


def _make_metadata_lines(rng: random.Random, train: list[dict]) -> list[dict]:
    def make_line(image_id, **overrides) -> str:
        return to_csv_line(
            {**make_lesion(rng, "any"), "image_id": image_id, **overrides}
        )

    raw_ages = [
        "1e3",
        "+.5",
        "-7.",
        "1E-2",
        "1e999",
        "inf",
        "Infinity",
        "0x10",
        "1d",
        "1f",
        " 1",
        "1_0",
        "١",
        ".",
        "e1",
    ]
    edge_case_lines = [
        *(make_line(row["image_id"]) for row in train[:6]),
        *(
            make_line(f"N_{n}", age_approx=raw_age)
            for n, raw_age in enumerate(raw_ages)
        ),
        *(
            make_line("T", target=target)
            for target in ("2", "1.0", "01", " 1", "NA", "")
        ),
        *(
            make_line(token)
            for token in (
                "",
                "NA",
                "N/A",
                "NaN",
                "nan",
                "null",
                "NULL",
                "None",
                "none",
                " NA",
            )
        ),
        make_line("quoted_null", patient_id="@").replace("@", '"NULL"'),
        make_line("quoted_empty", patient_id="@").replace("@", '""'),
        make_line("only_a_quote", attribution='"'),
        make_line("#hash", attribution='back\\slash\\", too'),
        make_line("unclosed", attribution="@").replace("@", '"never closed'),
        make_line("too_many") + ",",
        "too,few",
        "",
    ]
    rows = [
        *make_delivery("a.csv", 60, edge_case_lines),
        *make_delivery(
            "b.csv",
            60,
            [make_line(train[0]["image_id"]), make_line("N_0"), make_line("N_0")],
        ),
        *make_delivery(
            "z_early.csv",
            5,
            [make_line(train[1]["image_id"], target=1), make_line("early_only")],
        ),
        *make_delivery("header_only.csv", 9, []),
    ]
    return rows + rng.sample(rows, 12)


def _add_updates_and_duplicates(
    rng: random.Random, rows: list[dict], score_col: str, ts_col: str
) -> list[dict]:
    """Add updates with earlier and later timestamps, one frequently updated hot key, and exact duplicates."""
    rows_to_update = [*rng.sample(rows, len(rows) // 8), *[rows[0]] * 40]
    updates = [
        {
            **row,
            score_col: rng.choice(SCORES),
            ts_col: row[ts_col] + timedelta(minutes=(n + 1) * rng.choice([-7, 7])),
        }
        for n, row in enumerate(rows_to_update)
    ]
    all_rows = rows + updates
    all_rows += rng.sample(all_rows, len(all_rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _make_oof_scores(rng: random.Random, train: list[dict]) -> list[dict]:
    def make_score_row(model: str, row: dict, score: float | None) -> dict:
        fold = rng.randrange(5)
        prediction = {
            "model": model,
            "fold": fold,
            "oof_preds": score,
            "model_filename": f"fold{fold}.bin",
        }
        return {**row, **prediction, "written_at": timestamp_at(rng.randrange(600))}

    unmatched_row = {"image_id": "unknown", "target": 1}
    benign_rows = [row for row in train if not row["target"]]
    noisy_scores = [
        make_score_row(
            model, row, round(rng.random() * 0.7 + 0.3 * row["target"], digits)
        )
        for model, digits in (("net_a", 6), ("net_b", 2), ("net_c", 1))
        for row in [*train[3:], unmatched_row]
    ]
    return [
        *_add_updates_and_duplicates(rng, noisy_scores, "oof_preds", "written_at"),
        *(make_score_row("constant", row, 0.01) for row in train),
        *(make_score_row("one_class", row, rng.random()) for row in benign_rows[:9]),
        *(make_score_row("all_bad", row, NAN) for row in train[:4]),
        make_score_row("single", train[50], 0.3),
    ]


def _make_test_scores(rng: random.Random, test: list[dict]) -> list[dict]:
    rows = [
        {
            **row,
            "model": model,
            "fold": fold,
            "score": round(rng.random(), 1),
            "written_at": timestamp_at(fold),
        }
        for row in [*test[2:], {"image_id": "unknown"}]
        for model, folds in (
            ("net_a", range(5)),
            ("net_b", (0, 1, 2, 3, 7, 13, -1)),
            ("net_c", (2,)),
            ("other", (0,)),
        )
        for fold in folds
    ]
    base = {**test[0], "written_at": timestamp_at(0)}
    singletons = [
        {**base, "model": "lone", "fold": 0, "score": 0.2},
        {**base, "model": "bad", "fold": 0, "score": NAN},
    ]
    return _add_updates_and_duplicates(rng, rows, "score", "written_at") + singletons


def _make_epoch_history(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": 5_000_000_000 + run,
            "model": f"net_{run % 2}",
            "fold": fold,
            "epoch": epoch,
            **{
                name: rng.choice([0.1, 0.2, 0.4, NAN, None])
                for name in ("train_loss", "valid_loss", "lr")
            },
            "valid_pauc": rng.choice([0.1, 0.12, 0.15, NAN, None]),
            "logged_at": timestamp_at(epoch),
        }
        for run in range(9)
        for fold in range(1 + run % 3)
        for epoch in range(1, 25 if run == 1 else 5)
    ]
    diverged_run = {**rows[0], "run_id": 1, "valid_pauc": NAN}
    return [
        *_add_updates_and_duplicates(rng, rows, "valid_pauc", "logged_at"),
        diverged_run,
    ]


def _make_model_files(rng: random.Random) -> list[dict]:
    categories = [
        "site_arm",
        "site_arm ",
        "site_",
        "site_nan",
        "site_it's",
        "tile_type_nan",
        "lv_location_Back, high",
    ]
    features = [
        *(f"pool_{n}" for n in range(49)),
        *MEASURES,
        "sex",
        "n_images",
        *categories,
        "lv_location_simple_Leg",
    ]
    edge_terms = [
        ("pool_3", 0.5),
        ("pool_03", 9.0),
        ("pool_4", None),
        ("pool_5", NAN),
        (None, 1.0),
        ("unheard_of", 3.0),
    ]

    def make_model(model_dir: str, file_name: str) -> dict:
        terms = [(name, rng.uniform(-0.1, 0.1)) for name in features] + edge_terms
        weights = [
            {"feature": name, "weight": weight}
            for name, weight in rng.sample(terms, len(terms))
        ]
        return {
            "model_dir": model_dir,
            "file_name": file_name,
            "bias": rng.uniform(-1, 1),
            "weights": weights,
        }

    checkpoints = [
        "fold0_pAUC0.15_Loss0.3_epoch5.bin",
        "fold00_pAUC0.1499_Loss0.1_epoch8.bin",
        "fold1_pAUC0.13_Loss0.2_epoch12.bin",
        "fold1_pAUC0.130_Loss0.2_epoch8.bin",
        "fold2_pAUC0.11_Loss2_epoch6.bin.bak",
        "fold2_pAUC0.11_Loss2_epoch6.bin",
        "fold3_pAUC-inf_Loss-inf_epoch8.bin",
        "old_fold3_pAUC0.19_Loss0.1_epoch1.bin",
        "fold3_pauc0.19_Loss0.1_epoch1.bin",
        "fold3_pAUC0.1.9_Loss0.1_epoch1.bin",
        "fold3_pAUC0.19_Loss0.1_epoch1xbin",
        "fold4_pAUC0.19_Loss0.1_epoch1234567890.bin",
        "fold7_pAUC0.19_Loss0.1_epoch1.bin",
    ]
    return [
        make_model("image_only", "best.bin"),
        make_model("fusion", "best.bin"),
        *(make_model("fusion_cv", name) for name in checkpoints),
        {"model_dir": "logs_only", "file_name": "history.csv"},
    ]


def _make_external_record(rng: random.Random, known_lesions: list[dict]) -> dict:
    return {
        "image_id": rng.choice(
            [rng.choice(known_lesions)["image_id"], f"X_{rng.randrange(30)}"]
        ),
        "patient_id": rng.choice([None, None, "P_hot", "P_test_only", "Q_1", ""]),
        "sex": "male",
        "age_approx": rng.choice([None, NAN, 40.0]),
        "diagnosis": rng.choice(["mole", "Mole", None]),
        "benign_malignant": rng.choice(
            ["benign", "Benign", "malignant", "unknown", None]
        ),
        "lesion_id": rng.choice([None, "L_1"]),
        "target": rng.randrange(2),
        "tfrecord": rng.choice([-1, 0, None]),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    train = [make_lesion(rng, f"{rng.choice(['I', 'i', '_'])}{n}") for n in range(400)]
    train[10].update(dict.fromkeys(MEASURES, NAN))
    train[11]["mel_thick_mm"] = 1.5
    test = [make_lesion(rng, f"T{n}") for n in range(30)] + [
        make_lesion(rng, train[0]["image_id"])
    ]
    test[12].update(
        patient_id="P_test_only",
        sex="other",
        tbp_lv_location="Ear",
        tbp_tile_type="plain",
    )
    train_ids, test_ids = ([row["image_id"] for row in rows] for rows in (train, test))
    external_rows = [_make_external_record(rng, train + test) for _ in range(300)]
    cohorts = {
        (row["image_id"], rng.choice(["older", "recent"])): row
        for row in external_rows[:80]
    }
    return {
        "train_metadata": train,
        "test_metadata": test,
        "train_images": _make_images([*train_ids[:-3], "orphan"]),
        "test_images": _make_images([*test_ids[2:], "_orphan", train_ids[-1]]),
        "metadata_lines": _make_metadata_lines(rng, train),
        "submission_template": [
            {"image_id": image_id, "target": 0.3}
            for image_id in ["extra", *test_ids[:0:-1]]
        ],
        "oof_scores": _make_oof_scores(rng, train),
        "test_scores": _make_test_scores(rng, test),
        "epoch_history": _make_epoch_history(rng),
        "model_files": _make_model_files(rng),
        "prior_cohorts": [
            {**row, "image_name": name, "cohort": cohort}
            for (name, cohort), row in cohorts.items()
        ],
        "archive_metadata": external_rows + [external_rows[0]] * 150,
    }

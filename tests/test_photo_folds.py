"""Tests for grouping patients by duplicate photos. All data is synthetic."""

import random

import numpy as np
import pytest

from foldwright.operators import joins
from foldwright.plans import photo_folds
from tests.support import create_local_df


def reference_patient_groups(patient_by_image: dict, photo_by_image: dict) -> dict:
    """Find connected components by propagating the minimum patient ID across shared photos until convergence."""
    labels = {patient: patient for patient in patient_by_image.values()}
    while True:
        previous_labels = dict(labels)
        for photo in set(photo_by_image.values()):
            patients = [
                patient
                for image_id, patient in patient_by_image.items()
                if photo_by_image.get(image_id) == photo
            ]
            labels |= dict.fromkeys(
                patients, min((labels[patient] for patient in patients), default=None)
            )
        if labels == previous_labels:
            return {
                image_id: labels[patient]
                for image_id, patient in patient_by_image.items()
            }


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, -1])
def test_patient_groups_match_reference_label_propagation(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rng = random.Random(3)
    patient_by_image = {
        f"i{n}": rng.choice([None, "hot", f"p{n % 70}", f"p{n % 70}"])
        for n in range(400)
    }
    photo_by_image = {
        f"i{n}": rng.choice(["placeholder", f"photo{n % 40}", f"photo{n % 40}"])
        for n in range(290, 410)
    }
    lesions = create_local_df(
        spark, patient_by_image.items(), "image_id string, patient_id string"
    )
    photos = create_local_df(
        spark, photo_by_image.items(), "image_id string, photo string"
    )

    expected = reference_patient_groups(
        {
            image_id: patient or image_id
            for image_id, patient in patient_by_image.items()
        },
        photo_by_image,
    )
    actual = (
        photo_folds.group_patients_by_shared_photos(lesions, photos)
        .select("image_id", "group_key")
        .collect()
    )
    assert sorted(actual) == sorted(expected.items())

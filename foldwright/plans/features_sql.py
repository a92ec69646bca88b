"""Reference SQL queries for the feature jobs."""

from foldwright.plans.common_sql import LESIONS, finite_or_null
from foldwright.sources.schemas import MEASURES, SKEWED_MEASURES

_SHORT_NAMES = ", ".join(
    f"{name} AS {name.removeprefix('tbp_lv_')}"
    for name in MEASURES
    if name.startswith("tbp_lv_")
)
_COMBINED_SITE = "anatom_site_general || '_' || tbp_lv_location"

_SHAPE = """
    minoraxismm / diam AS lesion_size_ratio,
    areamm2 / (perimetermm * perimetermm) AS lesion_shape_index,
    norm_border + symm_2axis AS border_complexity,
    perimetermm / areamm2 AS perimeter_to_area_ratio,
    areamm2 / perimetermm AS area_to_perimeter_ratio,
    symm_2axis * norm_border AS symmetry_border_consistency,
    symmetry_border_consistency / border_complexity AS consistency_symmetry_border,
    border_complexity + lesion_shape_index AS shape_complexity_index,
    CASE WHEN areamm2 + 1 > 0 THEN ln(areamm2 + 1) END AS log_lesion_area,
    symm_2axis * perimetermm AS symmetry_perimeter_interaction,
    CASE WHEN areamm2 > 0 THEN perimetermm / (2 * pi() * sqrt(areamm2 / pi())) END AS border_length_ratio
"""

_COLOR = """
    abs(h - hext) AS hue_contrast,
    abs(l - lext) AS luminance_contrast,
    sqrt(deltaa * deltaa + deltab * deltab + deltal * deltal) AS lesion_color_difference,
    color_std_mean / radial_color_std_max AS color_uniformity,
    deltalbnorm + norm_color AS lesion_visibility_score,
    stdl / lext AS color_consistency,
    stdl * lext / (stdl + lext) AS consistency_color,
    h * color_std_mean AS hue_color_std_interaction,
    deltaa + deltab + deltal + deltalbnorm AS color_contrast_index,
    (h + hext) / 2 AS mean_hue_difference,
    lesion_color_difference / sqrt(3) AS std_dev_contrast,
    (deltaa + deltab + deltal) / 3 AS overall_color_difference,
    color_std_mean / stdlext AS color_variance_ratio,
    luminance_contrast + abs(a - aext) + abs(b - bext) AS color_range
"""

_COMPOSITE = """
    (norm_border + norm_color + eccentricity) / 3 AS lesion_severity_index,
    (color_std_mean + area_perim_ratio + symm_2axis) / 3 AS color_shape_composite_index,
    (area_perim_ratio + eccentricity + norm_color + symm_2axis) / 4 AS comprehensive_lesion_index,
    norm_border * norm_color AS border_color_interaction,
    diam / deltalbnorm AS size_color_contrast_ratio,
    radial_color_std_max * symm_2axis AS color_asymmetry_index,
    eccentricity * color_std_mean AS shape_color_consistency
"""

_POSITION_AGE = """
    sqrt(x * x + y * y + z * z) AS position_distance_3d,
    atan2(y + 0.0, x + 0.0) AS lesion_orientation_3d,
    areamm2 * position_distance_3d AS volume_approximation_3d,
    diam * age_approx AS size_age_interaction,
    diam / age_approx AS normalized_lesion_size,
    nevi_confidence / age_approx AS age_normalized_nevi_confidence,
    size_age_interaction * symm_2axis AS age_size_symmetry_index,
    age_approx * areamm2 * symm_2axis AS index_age_size_symmetry
"""


def _build_feature_query(
    exprs: str, table: str = "train_metadata", keys: str = "image_id"
) -> str:
    return f"""
    SELECT {keys}, {finite_or_null(f"COLUMNS(* EXCLUDE ({keys}))")}
    FROM (SELECT {keys}, {exprs} FROM (SELECT *, clin_size_long_diam_mm AS diam, {_SHORT_NAMES} FROM {table}))
    """


SHAPE_FEATURES = _build_feature_query(_SHAPE)
COLOR_FEATURES = _build_feature_query(_COLOR)
COMPOSITE_FEATURES = _build_feature_query(_COMPOSITE)
POSITION_AGE_FEATURES = f"""
SELECT derived.*, {_COMBINED_SITE} AS combined_anatomical_site
FROM ({_build_feature_query(_POSITION_AGE)}) derived JOIN train_metadata USING (image_id)
"""

PATIENT_IMAGE_COUNTS = f"""
SELECT *, ln(1 + patient_images) AS n_images FROM (
    SELECT split, image_id, patient_id,
        nullif(count(patient_id) OVER (PARTITION BY split, patient_id), 0) AS patient_images
    FROM {LESIONS}
)
"""

_SCALED = {
    name: (
        f"CASE WHEN {finite_or_null(name)} > -1 THEN ln(1 + {name}) END"
        if name in SKEWED_MEASURES
        else finite_or_null(name)
    )
    for name in MEASURES[1:]
}
_MISSING_FEATURE_CHECKS = ", ".join(
    f"CASE WHEN {expr} IS NULL THEN '{name}' END"
    for name, expr in sorted({**_SCALED, "n_images": "patient_id"}.items())
)

ROWS_WITH_MISSING_FEATURES = f"""
SELECT split, image_id, list_count(faults)::INT AS n_faulty, list_aggregate(faults, 'string_agg', ',') AS features
FROM (SELECT split, image_id, [{_MISSING_FEATURE_CHECKS}] AS faults FROM {LESIONS}) WHERE list_count(faults) > 0
"""

_IMPUTED_MEASURES = ", ".join(
    f"coalesce({finite_or_null(name)}, (SELECT median({finite_or_null(name)}) FROM train_metadata)) AS {name}"
    for name in MEASURES
)

MEDIAN_IMPUTATION = f"SELECT split, image_id, {_IMPUTED_MEASURES} FROM {LESIONS}"


def _distinct_values(expr: str, table: str) -> str:
    return f"(SELECT coalesce(list_sort(list_distinct(list({expr}))), []) FROM {table})"


_CODES = ", ".join(
    f"""
    CASE WHEN {expr} IS NULL THEN -1
        ELSE coalesce(list_position({_distinct_values(expr, "train_metadata")}, {expr}) - 1, -2)
    END::INT AS {name}
    """
    for name, expr in (
        ("sex_code", "sex"),
        ("tile_type_code", "tbp_tile_type"),
        ("location_code", "tbp_lv_location"),
        ("location_simple_code", "tbp_lv_location_simple"),
        ("combined_site_code", f"({_COMBINED_SITE})"),
    )
)

ORDINAL_ENCODING = f"SELECT split, image_id, {_CODES} FROM {LESIONS}"

TREE_FEATURE_TABLE = f"""
WITH filled AS ({MEDIAN_IMPUTATION})
SELECT * FROM (SELECT split, image_id, target FROM {LESIONS})
JOIN filled USING (split, image_id)
JOIN ({_build_feature_query(", ".join([_SHAPE, _COLOR, _COMPOSITE, _POSITION_AGE]), "filled", "split, image_id")})
    USING (split, image_id)
JOIN ({ORDINAL_ENCODING}) USING (split, image_id)
"""

_INDICATOR_GROUPS = (
    ("site_", "anatom_site_general"),
    ("tile_type_", "tbp_tile_type"),
    ("lv_location_", "tbp_lv_location"),
    ("lv_location_simple_", "tbp_lv_location_simple"),
)
_WITH_VOCABULARY = "(SELECT *, {} FROM lesions)".format(
    ", ".join(
        f"{_distinct_values(column, 'lesions')} AS {prefix}values"
        for prefix, column in _INDICATOR_GROUPS
    )
)
_INDICATORS = " || ".join(
    f"[(value IS NOT DISTINCT FROM {column})::INT FOR value IN list_append({prefix}values, NULL)]"
    for prefix, column in _INDICATOR_GROUPS
)
_ACTIVE_INDICATORS = ", ".join(
    f"'{prefix}' || coalesce({column}, 'nan')" for prefix, column in _INDICATOR_GROUPS
)

ONE_HOT_ENCODING = f"""
WITH lesions AS {LESIONS}
SELECT split, image_id, {_INDICATORS} AS indicators, [{_ACTIVE_INDICATORS}] AS active FROM {_WITH_VOCABULARY}
"""

META_FEATURE_VECTORS = f"""
WITH lesions AS {LESIONS}
SELECT split, image_id, ([
    coalesce({finite_or_null("age_approx")} / 90, 0),
    CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 ELSE -1 END,
    n_images,
    {", ".join(_SCALED.values())}
] || {_INDICATORS})::FLOAT[] AS features
FROM {_WITH_VOCABULARY} JOIN ({PATIENT_IMAGE_COUNTS}) USING (split, image_id)
"""

INDICATOR_POSITIONS = f"""
SELECT split, image_id, len(indicators)::INT AS size,
    [place::INT FOR place IN range(len(indicators)) IF indicators[place + 1] = 1] AS positions
FROM ({ONE_HOT_ENCODING})
"""

"""Reference SQL queries for the image jobs that do not decode pixel data."""

from foldwright.plans.common_sql import union_all


def _header_int(offset: int) -> str:
    return " + ".join(
        f"('0x' || substr(hex(content), {2 * (offset + i) + 1}, 2))::HUGEINT * {256**i}"
        for i in range(4)
    )


_READABLE = f"""
    CASE WHEN octet_length(content) >= 54 AND starts_with(hex(content), '424D')
        THEN octet_length(content) >= 54 + ({_header_int(22)}) * ((3 * ({_header_int(18)}) + 3) // 4 * 4)
        ELSE false
    END
"""

IMAGE_LOOKUP_WITH_FALLBACK = """
SELECT image_id, store, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM (SELECT image_id FROM train_metadata UNION SELECT image_id FROM test_metadata)
LEFT JOIN (
    SELECT 'train' AS store, * FROM train_images
    UNION ALL SELECT 'test', * FROM test_images WHERE image_id NOT IN (SELECT image_id FROM train_images)
) USING (image_id)
"""

IMAGE_STORE_AUDIT = "SELECT * FROM " + union_all(
    f"SELECT '{split}' AS split, image_id, '{problem}' AS problem FROM {from_clause}"
    for split in ("train", "test")
    for problem, from_clause in (
        ("no_image", f"{split}_metadata ANTI JOIN {split}_images USING (image_id)"),
        ("no_metadata", f"{split}_images ANTI JOIN {split}_metadata USING (image_id)"),
        ("unreadable", f"{split}_images WHERE NOT {_READABLE}"),
    )
)

LESIONS_WITH_IMAGES = f"""
SELECT image_id, patient_id, target, coalesce(status, 'absent') AS status,
    CASE WHEN status = 'ok' THEN ({_header_int(22)})::INT END AS height,
    CASE WHEN status = 'ok' THEN ({_header_int(18)})::INT END AS width,
    content
FROM train_metadata
LEFT JOIN (SELECT *, CASE WHEN {_READABLE} THEN 'ok' ELSE 'unreadable' END AS status FROM train_images) USING (image_id)
"""

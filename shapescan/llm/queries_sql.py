"""Reference implementations of corpus reports in DuckDB SQL, for comparing results."""

from __future__ import annotations

import string

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised)
"""

SELECT * FROM $arrived_rows
WHERE upload_id = (
    SELECT upload_id FROM $judged_uploads
    WHERE verdict = 'accepted'
    ORDER BY uploaded_at DESC, upload_id DESC
    LIMIT 1
)

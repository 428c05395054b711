SELECT relay_id, seq, kind, sender, recipient, id, text, file, filename, list_sort(key_names) AS key_names,
    is_parcel, is_identify, coalesce(kind = 'message' AND raw = '{}', false) AS is_sentinel, error
FROM decoded_log

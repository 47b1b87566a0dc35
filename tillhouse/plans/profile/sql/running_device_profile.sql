-- uses: running_sets
SELECT uid, ts, pv, coalesce(array_to_string(COLUMNS(['os', 'ch', 'md', 'ba']), ','), ''), search_item_count
FROM running_sets

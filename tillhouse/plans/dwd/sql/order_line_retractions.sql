-- uses: signed_line_versions
SELECT * EXCLUDE (arrived_ms, emitted_ms) FROM signed_line_versions

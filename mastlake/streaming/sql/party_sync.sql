-- uses: party_state
SELECT * EXCLUDE (last_offset, messages) FROM party_state

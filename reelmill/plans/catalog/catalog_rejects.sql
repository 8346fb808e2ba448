-- uses: entry_faults
SELECT * EXCLUDE (adult) FROM entry_faults WHERE adult = 'False'

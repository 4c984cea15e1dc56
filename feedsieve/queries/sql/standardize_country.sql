SELECT arrival_no, cell, canonical FROM canonical_cells WHERE field = 'country'

SELECT field, arrival_no, canonical FROM canonical_cells

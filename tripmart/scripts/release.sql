-- Frees the memory that prepare.sql took. Its views stay and read the star afresh.

-- name: release_subtotals
UNCACHE TABLE IF EXISTS vw_subtotals;

-- name: release_amounts
UNCACHE TABLE IF EXISTS vw_amounts;

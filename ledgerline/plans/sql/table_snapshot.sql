-- A snapshot of has_role reads back as the same rows.
SELECT parent, parenttype, role FROM has_role

-- Clean records of division DIVISI PRODUKSI with a valid or expired status.
SELECT * FROM clean_register WHERE division = 'DIVISI PRODUKSI' AND status IN ('Berlaku', 'Tidak Berlaku')

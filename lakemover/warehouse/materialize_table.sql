-- The managed copy holds every case file unchanged.
SELECT * FROM case_files

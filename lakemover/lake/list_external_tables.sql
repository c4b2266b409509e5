-- The tables of the external schema cards_ext.
SELECT tablename AS table_name FROM external_tables WHERE schemaname = 'cards_ext'

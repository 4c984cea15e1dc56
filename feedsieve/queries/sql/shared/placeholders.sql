-- Stripped, lower-cased text that stands for nothing.
SELECT unnest(['', 'nan', 'none', 'null']) AS word

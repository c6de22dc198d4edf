-- include: conformed
SELECT * FROM conformed

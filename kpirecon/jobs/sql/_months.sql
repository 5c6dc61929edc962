-- English month names (three-letter and full, lower case) and their numbers.
months(name, m) AS (VALUES ('jan',1),('feb',2),('mar',3),('apr',4),('may',5),('jun',6),('jul',7),('aug',8),('sep',9),('oct',10),('nov',11),('dec',12),
  ('january',1),('february',2),('march',3),('april',4),('june',6),('july',7),('august',8),('september',9),('october',10),('november',11),('december',12))

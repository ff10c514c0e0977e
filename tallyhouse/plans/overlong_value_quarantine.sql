SELECT DISTINCT ticket_id, column_name, strlen(content) AS byte_length,
  length(content) AS char_length
FROM (
  UNPIVOT (FROM aftersale_tickets WHERE dt = '2021-04-14')
  ON dt, goods_bar_code, gd_cate_level1_name, gd_cate_level4_name, remark
  INTO NAME column_name VALUE content
)
WHERE strlen(content) > 65535

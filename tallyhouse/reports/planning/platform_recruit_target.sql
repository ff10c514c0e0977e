SELECT plan_month AS date, high_person AS hk_target, middle_person AS svip_target,
  vvip_person AS vvip_target, primary_person AS vip_target
FROM plan_figures
WHERE src = 'member_target'

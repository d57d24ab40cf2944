-- uses: conversion_labels, user_day_features
SELECT * FROM conversion_labels LEFT JOIN user_day_features USING (user_id, date)

SELECT date_day, site, content_source, product_type, priority, page, placement, advertiser_category, campaign_target,
       '' AS new_column_test,
       * EXCLUDE (date_day, site, content_source, product_type, priority, page, placement, advertiser_category,
                  campaign_target)
FROM ads_extract
